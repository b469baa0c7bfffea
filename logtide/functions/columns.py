"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO 8601 event time accepted for access records: a calendar date, then an
# optional time ('T' or a space) with optional seconds and fraction, then an
# optional 'Z' or numeric offset.  Groups: 1 date, 2 hour, 3 minute,
# 4 seconds, 5 fraction, 6 zone.
ISO_EVENT_TIME = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)

# Error times must match yyyy-MM-dd'T'HH:mm:ss'Z' exactly.
STRICT_ERROR_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"


# A zone right after a time of day: 'Z' or a numeric offset.
ZONED_TIME = r"\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)\z"

# A time of day given to the minute and followed directly by its zone;
# Spark's cast needs seconds there, so ':00' is inserted before the zone.
MINUTE_BEFORE_ZONE = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(?=Z|[+-])"


def parse_event_time(text: Column) -> Column:
    """Parse an ISO 8601 access-log time; anything else is NULL.

    A missing time of day is midnight, a missing zone is UTC, and an offset
    is applied.  The result does not depend on the session time zone.
    After one regex gate, Spark's own timestamp cast does the work: zoned
    text casts directly (with ':00' seconds inserted when the time stops at
    the minute), zone-less text is read as UTC wall-clock time.
    """
    zoned = F.regexp_replace(text, MINUTE_BEFORE_ZONE, "$1:00").try_cast("timestamp")
    utc_wall = F.convert_timezone(F.lit("UTC"), F.current_timezone(),
                                  text.try_cast("timestamp_ntz")).cast("timestamp")
    return F.when(text.rlike(ISO_EVENT_TIME),
                  F.when(text.rlike(ZONED_TIME), zoned).otherwise(utc_wall))


def parse_error_time(text: Column) -> Column:
    """Parse an XML error time; only ``yyyy-MM-ddTHH:mm:ssZ`` is accepted."""
    return F.when(text.rlike(STRICT_ERROR_TIME), text.try_cast("timestamp"))


def parse_status(text: Column) -> Column:
    """Status or error code as an int.

    Numeric text is accepted when its fraction is zero ('200', '200.0');
    anything else, or a value outside the int range, is NULL.
    """
    dec = text.try_cast("decimal(38,18)")
    return F.when(dec % 1 == 0, dec.try_cast("int"))


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space, line breaks included."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a costly ``value`` as column ``name``.

    A filter on a plain column is moved ahead of it, with the whole expression in
    place of every mention of the column.  A filter on a generated one has to wait for it.
    """
    return df.select(*(c for c in df.columns if c != name), F.explode(F.array(value)).alias(name))


def day_date(year: Column | str = "year", month: Column | str = "month",
             day: Column | str = "day") -> Column:
    """The calendar date of partition columns; NULL when they name no date."""
    y, m, d = (F.col(c) if isinstance(c, str) else c for c in (year, month, day))
    return F.try_to_date(F.format_string("%04d-%02d-%02d", y, m, d), "yyyy-MM-dd")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def utc_format(ts: Column, pattern: str) -> Column:
    """Format a timestamp as UTC wall-clock time."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def landing_key(path: Column, root: str) -> Column:
    """The object key of a landed path: the part after the landing root."""
    return F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30))


def url_decode_key(key: Column) -> Column:
    """Decode a notification key: '+' is a space and %XX are UTF-8 bytes.

    A '%' that begins no escape stands for itself.
    """
    return F.url_decode(F.regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25"))


def spread_files(files: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Give per-file work at least one task per core.

    A file table stored in a few large row groups scans as a few
    partitions, and each task would then inflate and parse many whole files
    alone.  When the scan yields fewer partitions than the session's
    parallelism, rows (files) are spread by a hash of their path; a table
    that already scans as enough partitions keeps its layout, so a large
    lake never shuffles its raw bytes for this.

    ``scan`` is the plain table scan ``files`` derives from, when ``files``
    contains a join: its partition count is read without running anything,
    whereas asking a plan with exchanges would execute them.
    """
    probe = files if scan is None else scan
    target = files.sparkSession.sparkContext.defaultParallelism
    if probe.rdd.getNumPartitions() < target:
        return files.repartition(target, "path")
    return files
