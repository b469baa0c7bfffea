"""Files are checked and unpacked one by one, so that a batch of them never is in memory as text."""

from __future__ import annotations

import datetime as dt
import gzip

import pyarrow as pa

from logtide.operators import normalize, validate

LINE = b'{"timestamp": "2024-11-01T10:00:00Z"}'


def test_verdicts_come_from_arrow_values():
    got = validate.file_verdicts.func(pa.array(["ndjson", None]), pa.array([LINE, None], pa.binary()))
    assert got.to_pylist() == [{"event_date": dt.date(2024, 11, 1), "reason": None},
                               {"event_date": None, "reason": "unsupported_type"}]


def test_each_file_is_unpacked_into_a_batch_of_its_own():
    day = dt.date(2024, 11, 1)
    files = pa.RecordBatch.from_pydict({
        "path": ["a", "b", "c"], "format": ["json_gzip", "ndjson", "xml_errors"], "event_date": [day] * 3,
        "content": [gzip.compress(b"[" + LINE + b"]"), LINE, b"<r><error><service>s</service></error></r>"]})
    batches = list(normalize.unpacked_files(iter([files])))
    assert [b.num_rows for b in batches] == [1, 1, 1]
    assert [b["content"][0].as_py() for b in batches] == [b"[" + LINE + b"]", LINE, None]
    assert batches[2]["errors"][0].as_py()[0]["service"] == "s"
