"""Raw files read from a landing folder route exactly like the landed table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import functions as F

from logtide.operators import validate
from logtide.plans import landing
from logtide.sources import files
from logtide.streaming import ingest

from .landed import DIRTY_API, DIRTY_WEB, DIRTY_XML

# Made-up files: three dirty logs, an unsupported suffix, a file outside
# raw/, an empty file, and names that begin with marks or hold odd
# characters, written to a folder the test owns.
FOLDER_FILES = {
    "raw/web_2024-11-29.ndjson": DIRTY_WEB,
    "raw/api_2024-11-29.json.gz": DIRTY_API,
    "raw/errors_2024-11-29.xml": DIRTY_XML,
    "raw/notes.txt": b"not a log",
    "raw/empty.ndjson": b"",
    "raw/_held.ndjson": DIRTY_WEB,
    "raw/deep/er/.part é%20+[1].ndjson": DIRTY_WEB,
    "staging/web_2024-11-29.ndjson": DIRTY_WEB,
}


def _write_folder(root):
    for key, data in FOLDER_FILES.items():
        target = root / key
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(data)


def _verdicts(rows):
    return sorted((r.file_name, r.format, str(r.event_date), r.status, r.reason) for r in rows)


def test_folder_files_route_like_table_rows(spark, tmp_path):
    landing = tmp_path / "landing"
    _write_folder(landing)
    root = f"file:{landing}/"
    folder = files.read_landed_folder(spark, root)
    assert folder.columns == files.LANDED_COLUMNS
    got = {r.path.removeprefix(root): (r.length, bytes(r.content)) for r in folder.collect()}
    assert got == {key: (len(data), data) for key, data in FOLDER_FILES.items()}
    manifest = validate.validate_route_files(folder, root).collect()
    assert len(manifest) == 7
    by_name = {r.file_name: r for r in manifest}
    assert by_name["web_2024-11-29.ndjson"].status == validate.VALIDATED
    assert str(by_name["web_2024-11-29.ndjson"].event_date) == "2024-11-29"
    assert by_name["notes.txt"].status == validate.REJECTED
    assert by_name["empty.ndjson"].status == validate.REJECTED
    assert by_name["_held.ndjson"].status == validate.VALIDATED
    assert all(r.path.startswith(root + "raw/") for r in manifest)

    from .landed import at, landed
    table = landed(spark, [(k, v, at(1)) for k, v in FOLDER_FILES.items()])
    assert _verdicts(manifest) == _verdicts(validate.validate_route_files(table).collect())


def test_folder_stream_equals_folder_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    _write_folder(landing)
    root = f"file:{landing}/"
    stream = files.stream_landed_folder(spark, root, max_files_per_trigger=2)
    got = ingest.run_file_ingest(spark, stream, str(tmp_path / "ingest"), landing_root=root)
    want = validate.validate_route_files(files.read_landed_folder(spark, root), root)
    want = want.where(~F.col("file_name").rlike(r"^[_.]|^empty"))  # the stream's source has none of these
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    batches = spark.read.parquet(str(tmp_path / "ingest" / "manifest")).select("batch_id")
    assert batches.distinct().count() == 3


def test_routing_stores_every_file_once(spark, tmp_path):
    _write_folder(tmp_path)
    older, newer = tmp_path / "raw/web_2024-11-29.ndjson", tmp_path / "raw/again/web_2024-11-29.ndjson"
    newer.parent.mkdir()
    newer.write_bytes(DIRTY_WEB + b"\n")
    os.utime(older, (1, 1))
    stored = landing.route_landing_folder(spark, f"file:{tmp_path}").collect()
    by_name = {r.stored_key.rsplit("/", 1)[1]: r for r in stored}
    assert sorted(by_name) == [".part é%20+[1].ndjson", "_held.ndjson", "api_2024-11-29.json.gz",
                               "errors_2024-11-29.xml", "web_2024-11-29.ndjson"]
    assert by_name[newer.name].stored_key == f"validated/ndjson/year=2024/month=11/day=29/{newer.name}"
    assert (tmp_path / by_name[newer.name].stored_key).read_bytes() == newer.read_bytes()
    for row in stored:
        data = (tmp_path / row.stored_key).read_bytes()
        assert (row.length, row.content_sha256) == (len(data), hashlib.sha256(data).hexdigest())
    assert {str(p.relative_to(tmp_path / "rejected")) for p in (tmp_path / "rejected").rglob("*") if p.is_file()} == {
        "unsupported_type/notes.txt", "no_timestamp/empty.ndjson"}
    assert sorted(landing.route_landing_folder(spark, f"file:{tmp_path}").collect()) == sorted(stored)
