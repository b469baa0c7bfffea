"""Per-file verdicts: format, encoding, structure and the event day."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest

from logtide.functions.file_checks import file_verdict

D = dt.date


@pytest.mark.parametrize("fmt,content,expected", [
    ("ndjson", b'\n{"ip":"1"}\n{"timestamp":"2024-01-05T10:00:00Z"}\n', (D(2024, 1, 5), None)),
    ("ndjson", b'{"timestamp":"2024-01-05"}\n{oops\n', (D(2024, 1, 5), None)),
    ("ndjson", b'{oops\n{"timestamp":"2024-01-05"}\n', (None, "malformed")),
    ("ndjson", b'[1]\n{"timestamp":"2024-01-05"}\n', (None, "malformed")),
    ("ndjson", b'{"timestamp":"2024-11-29T23:30:00-05:00"}\n', (D(2024, 11, 29), None)),
    ("ndjson", b'{"timestamp":"junk"}\n', (None, "bad_timestamp")),
    ("ndjson", b'{"timestamp":1729328400}\n', (None, "bad_timestamp")),
    ("ndjson", b'', (None, "no_timestamp")),
    ("ndjson", b'\n  \n', (None, "no_timestamp")),
    ("ndjson", b'\xef\xbb\xbf{"timestamp":"2024-01-05"}\n', (None, "malformed")),
    ("ndjson", b'{"timestamp":"2024-01-05","ua":"caf\xe9"}\n', (None, "bad_encoding")),
    ("ndjson", b'{"timestamp":"2024-01-05"}\r\n{"x":1}\r\n', (D(2024, 1, 5), None)),
    ("json_gzip", gzip.compress(b'[{"timestamp":"2024-01-05T00:00:00Z"}]'), (D(2024, 1, 5), None)),
    ("json_gzip", gzip.compress(b'[\n {\n  "timestamp": "2024-01-06"\n }\n]'), (D(2024, 1, 6), None)),
    ("json_gzip", gzip.compress(b'[]'), (None, "no_timestamp")),
    ("json_gzip", gzip.compress(b'{"timestamp":"2024-01-05"}'), (None, "malformed")),
    ("json_gzip", gzip.compress(b'{"timestamp":"2024-01-05"}\n{"timestamp":"2024-01-05"}\n'),
     (None, "malformed")),
    ("json_gzip", gzip.compress(b'[5, {"timestamp":"2024-01-05"}]'), (None, "malformed")),
    ("json_gzip", b'[{"timestamp":"2024-01-05"}]', (None, "bad_gzip")),
    ("json_gzip", gzip.compress(b'[{"timestamp":"2024-01-05"}]')[:-6], (None, "bad_gzip")),
    ("xml_errors", b'<r><error><errorTime>2024-01-05T00:00:00Z</errorTime></error></r>',
     (D(2024, 1, 5), None)),
    ("xml_errors", b'<error><errorTime>2024-01-05T00:00:00Z</errorTime></error>',
     (None, "no_timestamp")),
    ("xml_errors", b'<r><error><errorTime>2024-01-05T00:00:00Z</errorTime></r>',
     (None, "malformed")),
    ("xml_errors", b'<r><!-- <error><errorTime>2020-01-01</errorTime></error> -->'
                   b'<a><error><errorTime></errorTime></error><error><errorTime>2024-01-07'
                   b'</errorTime></error></a></r>', (D(2024, 1, 7), None)),
    (None, b'anything', (None, "unsupported_type")),
])
def test_file_verdict(fmt, content, expected):
    assert file_verdict(fmt, content) == expected


def test_event_time_forms(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from logtide.functions.columns import parse_error_time, parse_event_time, parse_status

    utc = dt.timezone.utc
    cases = {
        "2024-10-19T10:01:24+01:00": dt.datetime(2024, 10, 19, 9, 1, 24, tzinfo=utc),
        "2024-10-19T10:01:24+0100": dt.datetime(2024, 10, 19, 9, 1, 24, tzinfo=utc),
        "2024-10-19T10:01:24+01": dt.datetime(2024, 10, 19, 9, 1, 24, tzinfo=utc),
        "2024-10-19T10:01:24.123456789Z": dt.datetime(2024, 10, 19, 10, 1, 24, 123456, tzinfo=utc),
        "2024-10-19 09:58:22": dt.datetime(2024, 10, 19, 9, 58, 22, tzinfo=utc),
        "2024-10-19": dt.datetime(2024, 10, 19, tzinfo=utc),
        "2024-10-19T09:00Z": dt.datetime(2024, 10, 19, 9, 0, tzinfo=utc),
        "2024-10-19T09:00+05:30": dt.datetime(2024, 10, 19, 3, 30, tzinfo=utc),
        "2024-10-19T09:00-0530": dt.datetime(2024, 10, 19, 14, 30, tzinfo=utc),
        "2024-10-19 09:00+01": dt.datetime(2024, 10, 19, 8, 0, tzinfo=utc),
        "2024-10-19 09:00": dt.datetime(2024, 10, 19, 9, 0, tzinfo=utc),
        "2024-10-19T09:00:05.5+01:00": dt.datetime(2024, 10, 19, 8, 0, 5, 500000, tzinfo=utc),
        "2024-10-19T09:00:05.5": dt.datetime(2024, 10, 19, 9, 0, 5, 500000, tzinfo=utc),
        "2024-10-19T23:30:00-05:00": dt.datetime(2024, 10, 20, 4, 30, tzinfo=utc),
        "10:00:00": None, "junk": None, "1729328400": None, "2024-02-30": None,
        " 2024-10-19": None, "2024-10-19T25:00:00Z": None,
        "2024-10-19T09Z": None, "2024-10-19T09:00:00+5": None, "2024-10-19Z": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    for tz in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        try:
            got = {r.t: r.ts for r in df.select("t", parse_event_time(F.col("t")).alias("ts"))
                   .collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        for text, want in cases.items():
            have = got[text]
            have = None if have is None else have.astimezone(utc) if have.tzinfo else \
                have.replace(tzinfo=dt.datetime.now().astimezone().tzinfo).astimezone(utc)
            assert have == want, (tz, text, have, want)
    strict = spark.createDataFrame([("2024-10-19T12:03:00.500Z",), ("2024-10-19T12:03:00Z",)],
                                   "t string").select(parse_error_time(F.col("t"))).collect()
    assert strict[0][0] is None and strict[1][0] is not None
    codes = spark.createDataFrame([("200",), ("200.0",), ("200.5",), ("5xx",), (" 404 ",),
                                   ("99999999999",), (None,)], "s string")
    assert [r[0] for r in codes.select(parse_status(F.col("s"))).collect()] == \
        [200, 200, None, None, 404, None, None]
