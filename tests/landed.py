"""Builders for small landed-file tables used by the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import json

from pyspark.sql import DataFrame, SparkSession

ROOT = "file:/lake/landing/"
LANDED_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def landed(spark: SparkSession, files: list[tuple[str, bytes, dt.datetime]]) -> DataFrame:
    rows = [(ROOT + key, when, len(data), bytearray(data)) for key, data, when in files]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def at(hour: int, minute: int = 0, day: int = 30) -> dt.datetime:
    return dt.datetime(2024, 11, day, hour, minute, tzinfo=dt.timezone.utc)


def ndjson(records: list[dict]) -> bytes:
    return "".join(json.dumps(r) + "\n" for r in records).encode()


def gz_array(records: list) -> bytes:
    return gzip.compress(json.dumps(records).encode())


def xml_errors(errors: list[dict]) -> bytes:
    body = "".join(
        "<error>" + "".join(f"<{k}>{v}</{k}>" for k, v in e.items()) + "</error>" for e in errors)
    return f'<?xml version="1.0" encoding="UTF-8"?><errors>{body}</errors>'.encode()


# Three made-up files for process date 2024-11-29, with deliberately dirty
# records: an exact repeat, a time with an offset that falls on the next UTC
# day, junk values, a corrupt line, a record without IP, and XML errors with
# a padded IP, no IP, a bad code, a fractional time and no time.
DIRTY_WEB = (
    b'{"timestamp":"2024-11-29T10:00:00Z","ip":"10.0.0.1","user_agent":"desktop","status":200,"request_type":"GET"}\n'
    b'{"timestamp":"2024-11-29T10:00:00Z","ip":"10.0.0.1","user_agent":"desktop","status":200,"request_type":"GET"}\n'
    b'{"timestamp":"2024-11-29T23:30:00-05:00","ip":"10.0.0.2","user_agent":"mobile","status":"503","request_type":"POST"}\n'
    b'{"timestamp":"junk","ip":"10.0.0.3","status":"5xx","extra":1}\n'
    b'{oops\n'
)
DIRTY_API = gzip.compress(
    b'[{"timestamp":"2024-11-29T11:00:00Z","ip":"10.0.0.1","user_agent":"bot","status":201,"request_type":"PUT"},'
    b'{"timestamp":"2024-11-29T11:00:01.250Z","user_agent":"mobile","status":404}]')
DIRTY_XML = b"""<errors>
  <error><errorTime>2024-11-29T12:00:00Z</errorTime><clientIp> 10.0.0.9 </clientIp><errorCode>500</errorCode><service>auth</service></error>
  <error><errorTime>2024-11-29T12:01:00Z</errorTime><errorCode>502</errorCode><service>billing</service></error>
  <error><errorTime>2024-11-29T12:02:00Z</errorTime><clientIp>10.0.0.8</clientIp><errorCode>E42</errorCode><service>auth</service></error>
  <error><errorTime>2024-11-29T12:03:00.500Z</errorTime><clientIp>10.0.0.7</clientIp><errorCode>500</errorCode><service>auth</service></error>
  <error><clientIp>10.0.0.6</clientIp><errorCode>500</errorCode><service>auth</service></error>
</errors>"""


def dirty_day(spark: SparkSession) -> DataFrame:
    return landed(spark, [("raw/web/web.ndjson", DIRTY_WEB, at(1)),
                          ("raw/api/api.json.gz", DIRTY_API, at(1)),
                          ("raw/errors/errors.xml", DIRTY_XML, at(1))])
