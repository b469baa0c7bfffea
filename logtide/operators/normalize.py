"""Normalization: current validated files become rows of the ``logs`` table.

Records come from the files' bytes:

* NDJSON -- one record per line that is not blank;
* gzipped JSON -- one record per element of the top-level array;
* XML -- one record per ``<error>`` element below the root.

JSON is parsed in the JVM with a declared all-string schema (no
inference); a line that is not a JSON object keeps its place as a row of
NULL fields.  Gzip inflation and XML element extraction are the only
per-file Python steps; they hold one file at a time, and all
per-record work (explode, parse, cast, checks) is built-in expressions.

Every record gets ``log_id`` = a hash of its file path and position, so a
rerun gives identical rows and ids.  Each record also carries the first
quality rule it fails (``reason``); kept rows, rejected rows and the run
summary are all projections of that one frame.

Quality modes:

* default -- only XML records are checked (time, IP and status non-NULL);
  a corrupt JSON line is kept as a NULL-filled access row;
* strict -- every record must have a time, a non-empty IP and a status,
  and corrupt JSON lines are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions import file_checks
from logtide.functions.columns import (computed_once, parse_error_time, parse_event_time, parse_status,
                                       trim_whitespace)
from logtide.session import ship_package

LOG_COLUMNS = ["log_id", "event_timestamp", "ip_address", "device", "request_type",
               "status_code", "app_name", "log_type", "raw_format", "year", "month", "day"]

LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("request_type", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("log_type", T.StringType()),
    T.StructField("raw_format", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

REJECT_SCHEMA = ("source_path string, raw_format string, reason string, raw_record string, "
                 "year int, month int, day int")
REJECT_COLUMNS = ["source_path", "raw_format", "reason", "raw_record", "year", "month", "day"]

# Declared read schema of an access record; every field is read as text
# and typed afterwards, so a number, a string or a nested value never
# fails the parse.
ACCESS_RECORD_SCHEMA = ("timestamp string, ip string, user_agent string, status string, "
                        "request_type string, _corrupt_record string")

# Fields of access records that the log table lacks at first, and the columns that they become.
PROMOTED_FIELDS = "path variant, latency_ms string, trace_id variant, _corrupt_record string"
PROMOTED_SCHEMA = T.StructType([*LOG_SCHEMA, T.StructField("request_path", T.StringType()),
                                T.StructField("latency_ms", T.IntegerType()), T.StructField("trace_id", T.StringType())])

# Application name stamped on access rows of each source format.
ACCESS_APPS = {"ndjson": "web_app_1", "json_gzip": "api_service"}

# Row rejection reasons, in the order the rules are checked.
CORRUPT_RECORD = "corrupt_record"
BAD_TIMESTAMP = "bad_timestamp"
MISSING_IP = "missing_ip"
BAD_STATUS = "bad_status"


_XML_NAMES = ["errorTime", "clientIp", "errorCode", "service"]
_XML_FIELDS = T.StructType([T.StructField(name, T.StringType()) for name in _XML_NAMES])
_XML_RECORDS = pa.list_(pa.struct([(name, pa.string()) for name in _XML_NAMES]))


def unpacked_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Files with gzip inflated and XML errors extracted, one at a time, as their texts may be far larger than the files."""
    for batch in batches:
        for k in range(batch.num_rows):
            path, fmt, event_date, content = batch.slice(k, 1).columns
            errors = None
            if fmt[0].as_py() == "json_gzip":
                text = file_checks.inflate_text("json_gzip", content[0].as_py())
                content = pa.array([None if text is None else text.encode()], pa.binary())
            elif fmt[0].as_py() == "xml_errors":
                errors = file_checks.xml_error_records(file_checks.inflate_text("xml_errors", content[0].as_py()))
                content = pa.nulls(1, pa.binary())
            yield pa.RecordBatch.from_arrays([path, fmt, event_date, content, pa.array([errors], _XML_RECORDS)],
                                             ["path", "format", "event_date", "content", "errors"])


def log_id(path: Column, pos: Column) -> Column:
    """A stable id from the file path and the record's position in it.

    128 bits of SHA-256, shaped like a UUID; collisions are negligible at
    any realistic row count.
    """
    h = F.sha2(F.concat(path, F.lit("#"), pos.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def file_records(files: DataFrame) -> DataFrame:
    """One row per record of the given files, from a single pass over their bytes.

    ``files``: ``path, format, event_date, content``.  Returns ``path,
    format, event_date, pos, record, e``: ``record`` is the JSON text of an
    access record (an NDJSON line or a gzipped array element), ``e`` the
    four fields of an XML ``<error>``.  Gzip inflation and XML element
    extraction run in Python, a file at a time; NDJSON lines and
    JSON arrays are split in the JVM.  Blank NDJSON lines give no record
    but keep their line numbers, so positions are stable.
    """
    ship_package(files.sparkSession)
    fmt = F.col("format")
    gz, xml = fmt == "json_gzip", fmt == "xml_errors"
    plain = F.decode(F.col("content"), "UTF-8")
    json_parts = (F.when(fmt == "ndjson", F.split(plain, file_checks.LINE_BREAK))
                  .when(gz, F.from_json(plain, "array<string>")))
    no_xml = F.lit(None).cast(_XML_FIELDS)
    no_text = F.lit(None).cast("string")
    parts = F.when(xml, F.transform("errors", lambda e: F.struct(no_text.alias("record"), e.alias("e")))) \
        .otherwise(F.transform(json_parts, lambda r: F.struct(r.alias("record"),
                                                              no_xml.alias("e"))))
    unpacked = files.select("path", "format", "event_date", "content").mapInArrow(
        unpacked_files, T.StructType([*files.select("path", "format", "event_date", "content").schema,
                                      T.StructField("errors", T.ArrayType(_XML_FIELDS))]))
    exploded = unpacked.select("path", "format", "event_date",
                               F.posexplode(parts).alias("pos", "r"))
    blank = (F.col("format") == "ndjson") & F.col("r.record").rlike(r"^\s*$")
    return exploded.where(~blank).select("path", "format", "event_date", "pos",
                                         F.col("r.record").alias("record"), F.col("r.e").alias("e"))


def _first_failed_rule(corrupt: Column | None, strict: bool) -> Column:
    ip_missing = F.col("ip_address").isNull()
    if strict:
        ip_missing = ip_missing | (F.col("ip_address") == "")
    rule = F.when(F.col("event_timestamp").isNull(), F.lit(BAD_TIMESTAMP)) \
        .when(ip_missing, F.lit(MISSING_IP)) \
        .when(F.col("status_code").isNull(), F.lit(BAD_STATUS))
    if corrupt is not None:
        rule = F.when(corrupt, F.lit(CORRUPT_RECORD)).otherwise(rule)
    return rule


def _with_parsed_record(df: DataFrame, name: str, text: Column, fields: str = ACCESS_RECORD_SCHEMA) -> DataFrame:
    """``df`` with the fields of a text that is one JSON object and nothing else; otherwise NULL.

    The parser would ignore what follows an object, so the text is parsed as the
    first of two elements of an array.
    """
    schema = f"array<struct<{', '.join(field.replace(' ', ':') for field in fields.split(', '))}>>"
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), schema, {
        "columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false"})
    return (computed_once(df, name, F.when(text.rlike(r"^\s*\{"), elements))
            .withColumn(name, F.when(F.size(name) == 2, F.col(name)[0])))


def normalized_records(files: DataFrame, strict: bool = False) -> DataFrame:
    """Every record of the given current files, normalized, with ``reason``.

    ``files``: ``path, format, event_date, content`` of current validated
    files.  A NULL ``reason`` means the row is kept in the logs table.
    Columns: the 12 log columns plus ``source_path, pos, reason, raw_record``.
    Access and error records share one projection; each column picks its
    source by format, so the files are scanned once.
    """
    records = file_records(files)
    is_xml = F.col("format") == "xml_errors"
    parsed = _with_parsed_record(records, "j", F.when(~is_xml, F.col("record")))
    corrupt = ~is_xml & (F.col("record").isNull() | F.col("j").isNull()
                         | F.col("j._corrupt_record").isNotNull())

    def field(name: str) -> Column:
        return F.when(~corrupt, F.col(f"j.{name}"))

    app = (F.when(is_xml, F.coalesce(trim_whitespace(F.col("e.service")), F.lit("")))
           .when(F.col("format") == "ndjson", F.lit(ACCESS_APPS["ndjson"]))
           .otherwise(F.lit(ACCESS_APPS["json_gzip"])))
    rows = parsed.select(
        F.col("path").alias("source_path"), "event_date", "pos", corrupt.alias("corrupt"),
        F.when(is_xml, parse_error_time(F.col("e.errorTime")))
        .otherwise(parse_event_time(field("timestamp"))).alias("event_timestamp"),
        F.when(is_xml, F.coalesce(trim_whitespace(F.col("e.clientIp")), F.lit("")))
        .otherwise(field("ip")).alias("ip_address"),
        F.when(~is_xml, field("user_agent")).alias("device"),
        F.when(is_xml, F.lit("ERROR")).otherwise(field("request_type")).alias("request_type"),
        parse_status(F.when(is_xml, F.col("e.errorCode")).otherwise(field("status")))
        .alias("status_code"),
        app.alias("app_name"),
        F.when(is_xml, F.lit("error")).otherwise(F.lit("access")).alias("log_type"),
        F.when(is_xml, F.lit("xml")).otherwise(F.col("format")).alias("raw_format"),
        F.when(is_xml, F.to_json(F.col("e"))).otherwise(F.col("record")).alias("raw_record"),
        is_xml.alias("is_xml"))
    if strict:
        reason = _first_failed_rule(F.col("corrupt"), strict=True)
    else:
        reason = F.when(F.col("is_xml"), _first_failed_rule(None, strict=False))
    both = _with_day(computed_once(rows, "reason", reason))
    return both.select(
        log_id(F.col("source_path"), F.col("pos")).alias("log_id"),
        *LOG_COLUMNS[1:], "source_path", "pos", "reason", "raw_record")


def with_promoted_fields(records: DataFrame) -> DataFrame:
    """Kept rows of ``normalized_records`` in ``PROMOTED_SCHEMA``: with path, latency and trace id.

    Paths and trace ids count only if they are strings, latencies by the rule for
    status codes, so a field that turned from a number into text keeps its values.
    """
    def text(name: str) -> Column:
        value = F.col(f"more.{name}")
        return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))

    source = F.when(F.col("log_type") == "access", F.col("raw_record"))
    return (_with_parsed_record(records.where(F.col("reason").isNull()), "more", source, PROMOTED_FIELDS)
            .withColumn("more", F.when(F.col("more._corrupt_record").isNull(), F.col("more")))
            .select(*LOG_COLUMNS, text("path").alias("request_path"),
                    parse_status(F.col("more.latency_ms")).alias("latency_ms"), text("trace_id").alias("trace_id")))


def _with_day(df: DataFrame) -> DataFrame:
    return (df.withColumn("year", F.year("event_date")).withColumn("month", F.month("event_date"))
            .withColumn("day", F.dayofmonth("event_date")))


def kept_logs(records: DataFrame) -> DataFrame:
    """The rows written to the logs table."""
    return records.where(F.col("reason").isNull()).select(*LOG_COLUMNS)


def rejected_rows(records: DataFrame) -> DataFrame:
    """The rows normalization drops, with file, format, day and reason."""
    return records.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def run_summary(records: DataFrame, days: DataFrame) -> DataFrame:
    """Records read per format, rows written per log type and the XML keep rate.

    ``days``: one ``event_date`` per processed day (every event day of a
    current file), so a day whose files gave no records still reports.
    """
    kept = F.col("reason").isNull()
    per_day = records.groupBy("year", "month", "day").agg(
        F.count_if(F.col("raw_format") == "ndjson").alias("ndjson_records"),
        F.count_if(F.col("raw_format") == "json_gzip").alias("json_gzip_records"),
        F.count_if(F.col("raw_format") == "xml").alias("xml_records"),
        F.count_if(kept & (F.col("log_type") == "access")).alias("access_written"),
        F.count_if(kept & (F.col("log_type") == "error")).alias("error_written"))
    keyed = days.select(F.col("event_date").alias("process_date")).distinct().select(
        "process_date", F.year("process_date").alias("year"),
        F.month("process_date").alias("month"), F.dayofmonth("process_date").alias("day"))
    joined = keyed.join(per_day, ["year", "month", "day"], "left")

    def n(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    xml_records, error_written = n("xml_records"), n("error_written")
    rate = F.round(F.try_divide((error_written * 100).cast("decimal(38,6)"), xml_records), 2)
    return joined.select(
        "process_date", n("ndjson_records").alias("ndjson_records"),
        n("json_gzip_records").alias("json_gzip_records"), xml_records.alias("xml_records"),
        (n("ndjson_records") + n("json_gzip_records") + xml_records).alias("total_read"),
        n("access_written").alias("access_written"), error_written.alias("error_written"),
        (n("access_written") + error_written).alias("total_written"),
        (xml_records - error_written).alias("xml_dropped"),
        rate.cast("double").alias("xml_success_rate"))


# Top-level fields an access record is expected to carry, with the JSON
# type each must have when present and not null.
EXPECTED_FIELDS = [("timestamp", "string"), ("ip", "string"), ("user_agent", "string"),
                   ("status", "number"), ("request_type", "string")]


def _json_type_is(value_type: Column, kind: str) -> Column:
    if kind == "string":
        return value_type == "STRING"
    return value_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | \
        value_type.startswith("DECIMAL")


def schema_drift(files: DataFrame) -> DataFrame:
    """Access records per day carrying new, missing or retyped top-level fields.

    ``files``: ``path, format, event_date, content`` of current files.  Each
    record is parsed once into a variant and its key list is read once from
    its text, both in their own projection; the issue list is then set
    differences against the expected fields plus one type test per
    expected field, so no schema is inferred and nothing is re-parsed.
    """
    access = file_records(files).where(F.col("format") != "xml_errors")
    records = (_with_parsed_record(access, "fields", F.col("record"))
               .where(F.col("fields").isNotNull() & F.col("fields._corrupt_record").isNull()))
    parsed = records.select("event_date", "record",
                            F.try_parse_json(F.col("record")).alias("v"))
    objs = parsed.where(F.schema_of_variant(F.col("v")).startswith("OBJECT"))
    keyed = objs.select("event_date", "v", F.json_object_keys(F.col("record")).alias("keys"))
    keys = F.col("keys")
    expected = F.array(*[F.lit(name) for name, _ in EXPECTED_FIELDS])
    retyped = []
    for name, kind in EXPECTED_FIELDS:
        vtype = F.schema_of_variant(F.variant_get(F.col("v"), f"$.{name}", "variant"))
        retyped.append(F.when(F.array_contains(keys, name) & (vtype != "VOID")
                              & ~_json_type_is(vtype, kind), F.lit(name)))

    def tagged(names: Column, issue: str) -> Column:
        return F.transform(names, lambda k: F.struct(k.alias("field"), F.lit(issue).alias("issue")))

    issues = F.concat(tagged(F.array_except(keys, expected), "new"),
                      tagged(F.array_except(expected, keys), "missing"),
                      tagged(F.array_compact(F.array(*retyped)), "retyped"))
    flagged = keyed.select("event_date", F.explode(issues).alias("i"))
    return (flagged.groupBy("event_date", F.col("i.field").alias("field"),
                            F.col("i.issue").alias("issue"))
            .agg(F.count(F.lit(1)).alias("records")))
