"""Normalization of the sample landed files equals a plain-Python rendition.

The Python version reads every landed file with ``json``, ``gzip`` and
``ElementTree``, resolves corrections and duplicates with dicts, and types
each field by hand.  It shares no code with the Spark plan except the
per-file verdict, which has its own tests.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import json
import re
import xml.etree.ElementTree as ET
from decimal import Decimal, InvalidOperation

import duckdb

from logtide import jobs
from logtide.functions.file_checks import file_verdict

from .helpers import assert_same_rows

ROOT = "file:/lake/landing/"
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?"
                 r"(Z|[+-]\d{2}(?::?\d{2})?)?)?\Z")
STRICT_ERROR_TIME = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\Z")
FORMATS = [(".ndjson", "ndjson"), (".json.gz", "json_gzip"), (".xml", "xml_errors")]


def py_time(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    micros = int((frac or "0").ljust(9, "0")[:6])
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micros)
    except ValueError:
        return None
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        digits = zone[1:].replace(":", "")
        offset = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
        if zone[0] == "-":
            offset = -offset
    return local - offset


def py_status(value):
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value)
    try:
        number = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not number.is_finite() or number != number.to_integral_value():
        return None
    n = int(number)
    return n if -2**31 <= n < 2**31 else None


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def log_id(path, pos):
    h = hashlib.sha256(f"{path}#{pos}".encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:32]}"


def current_files(files):
    checked = []
    for path, mtime, content in files:
        key = path[len(ROOT):] if path.startswith(ROOT) else None
        if key is None or not key.startswith("raw/"):
            continue
        fmt = next((f for s, f in FORMATS if path.endswith(s)), None)
        day, reason = file_verdict(fmt, content)
        if reason is None:
            name = path.rsplit("/", 1)[1]
            dest = f"validated/{fmt}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}/{name}"
            checked.append((path, mtime, content, fmt, day, dest))
    newest = {}
    for f in checked:
        best = newest.get(f[5])
        if best is None or (f[1], f[0]) > (best[1], best[0]):
            newest[f[5]] = f
    earliest = {}
    for f in newest.values():
        sha = hashlib.sha256(f[2]).hexdigest()
        best = earliest.get(sha)
        if best is None or (f[1], f[0]) < (best[1], best[0]):
            earliest[sha] = f
    return list(earliest.values())


def py_rows(files):
    rows = []
    for path, _, content, fmt, day, _ in current_files(files):
        parts = (day.year, day.month, day.day)
        if fmt == "xml_errors":
            root = ET.fromstring(content.decode("utf-8"))
            errors = [el for el in root.iter("error") if el is not root]
            for pos, el in enumerate(errors):
                stamp = el.findtext("errorTime")
                when = py_time(stamp) if stamp and STRICT_ERROR_TIME.match(stamp) else None
                ip = (el.findtext("clientIp") or "").strip()
                status = py_status(el.findtext("errorCode"))
                service = (el.findtext("service") or "").strip()
                if when is None or status is None:
                    continue
                rows.append((log_id(path, pos), when, ip, None, "ERROR", status, service,
                             "error", "xml", *parts))
            continue
        if fmt == "json_gzip":
            records = list(enumerate(json.loads(gzip.decompress(content).decode("utf-8"))))
            app, raw = "api_service", "json_gzip"
        else:
            lines = re.split(r"\r\n|\r|\n", content.decode("utf-8"))
            records = []
            for pos, line in enumerate(lines):
                if line.strip():
                    try:
                        records.append((pos, json.loads(line)))
                    except ValueError:
                        records.append((pos, None))
            app, raw = "web_app_1", "ndjson"
        for pos, obj in records:
            obj = obj if isinstance(obj, dict) else {}
            rows.append((log_id(path, pos), py_time(obj.get("timestamp")), as_text(obj.get("ip")),
                         as_text(obj.get("user_agent")), as_text(obj.get("request_type")),
                         py_status(obj.get("status")), app, "access", raw, *parts))
    return rows


def test_normalized_logs_equal_python_rendition(spark, sf001):
    files = duckdb.sql(f"SELECT path, modification_time, content "
                       f"FROM '{sf001}/landed_files.parquet'").fetchall()
    expected = py_rows(files)
    actual = jobs.normalize_landed_logs(spark, sf001).collect()
    actual = [tuple(r[:1]) + ((r[1].astimezone(dt.timezone.utc).replace(tzinfo=None)
                               if r[1] is not None else None),) + tuple(r[2:]) for r in actual]
    assert len(expected) > 1000
    assert_same_rows(actual, expected)


EXPECTED_TYPES = {"timestamp": str, "ip": str, "user_agent": str, "status": "number",
                  "request_type": str}


class _Invalid(ValueError):
    pass


def _reject_constant(name):
    raise _Invalid(name)


def _strict_loads(text):
    """Standard JSON only (no NaN or Infinity); a repeated key keeps its last value."""
    return json.loads(text, parse_constant=_reject_constant)


def _type_ok(value, kind):
    if kind == "number":
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    return isinstance(value, kind)


def py_drift(files):
    counts = {}
    for _, _, content, fmt, day, _ in current_files(files):
        if fmt == "xml_errors":
            continue
        if fmt == "json_gzip":
            elements = json.loads(gzip.decompress(content).decode("utf-8"))
            texts = [json.dumps(e) for e in elements]
        else:
            texts = [t for t in re.split(r"\r\n|\r|\n", content.decode("utf-8")) if t.strip()]
        for text in texts:
            try:
                obj = _strict_loads(text)
            except ValueError:
                continue
            if not isinstance(obj, dict):
                continue
            issues = [(k, "new") for k in obj if k not in EXPECTED_TYPES]
            for name, kind in EXPECTED_TYPES.items():
                if name not in obj:
                    issues.append((name, "missing"))
                elif obj[name] is not None and not _type_ok(obj[name], kind):
                    issues.append((name, "retyped"))
            for field, issue in issues:
                counts[(day, field, issue)] = counts.get((day, field, issue), 0) + 1
    return [(*k, n) for k, n in counts.items()]


def test_schema_drift_equals_python_count(spark, sf001, odd):
    for folder in (sf001, odd):
        files = duckdb.sql(f"SELECT path, modification_time, content "
                           f"FROM '{folder}/landed_files.parquet'").fetchall()
        expected = py_drift(files)
        assert len(expected) > 10
        assert_same_rows(jobs.schema_drift(spark, folder).collect(), expected)


# Made-up records for the drift rules: a repeated key (last value wins), a
# string status, a missing IP, a NULL agent (present, not missing), an extra
# field, a non-object line and a NaN literal (not JSON, skipped).
DRIFT_WEB = (
    b'{"timestamp":"2024-11-29T10:00:00Z","ip":"10.0.0.1","user_agent":null,"status":200,'
    b'"request_type":"GET","status":"200"}\n'
    b'{"timestamp":"2024-11-29T10:01:00Z","user_agent":"bot","status":404,"request_type":"GET",'
    b'"trace":"x"}\n'
    b'[1, 2]\n'
    b'{"timestamp":"2024-11-29T10:02:00Z","ip":"10.0.0.2","user_agent":"m","status":NaN,'
    b'"request_type":"GET"}\n'
)
DRIFT_API = gzip.compress(
    b'[{"timestamp":"2024-11-29T11:00:00Z","ip":7,"user_agent":"a","status":1.5,'
    b'"request_type":"PUT"}, "not an object"]')


def test_schema_drift_rules_on_built_files(spark):
    from logtide.operators import normalize
    from logtide.plans import lake

    from .landed import at, landed

    files = [("raw/drift_2024-11-29.ndjson", DRIFT_WEB, at(1)),
             ("raw/drift_2024-11-29.json.gz", DRIFT_API, at(2))]
    table = landed(spark, files)
    manifest = lake.build_manifest(spark, table)
    got = normalize.schema_drift(lake.current_file_bytes(table, manifest)).collect()
    day = dt.date(2024, 11, 29)
    expected = [(day, "status", "retyped", 1), (day, "ip", "missing", 1),
                (day, "trace", "new", 1), (day, "ip", "retyped", 1)]
    assert_same_rows(got, expected)
    rows = [(ROOT + key, when.replace(tzinfo=None), data) for key, data, when in files]
    assert_same_rows(py_drift(rows), expected)
