"""Per-file checks that Spark's built-ins cannot express as a verdict.

A file is judged as a whole: gzip must inflate, the bytes must be UTF-8,
a JSON array or XML document must parse completely, and the first record
carrying a time decides the file's event day.  Spark's readers either fail
the job or silently drop such files, so this small helper runs once per
file inside an Arrow-batched pandas UDF and turns each failure into a
reason.  Everything else about a file (suffix, key, checksum, routing)
stays in JVM expressions.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json
import re
import xml.etree.ElementTree as ET
import zlib
from collections.abc import Iterator

# Rejection reasons, in the order the checks run.
UNSUPPORTED_TYPE = "unsupported_type"
BAD_GZIP = "bad_gzip"
BAD_ENCODING = "bad_encoding"
MALFORMED = "malformed"
NO_TIMESTAMP = "no_timestamp"
BAD_TIMESTAMP = "bad_timestamp"


# The field of a record that holds its time.
TIME_FIELDS = {"ndjson": "timestamp", "json_gzip": "timestamp", "xml_errors": "errorTime"}
# What ends a line of NDJSON; other Unicode separators may stand inside a value.
LINE_BREAK = r"\r\n|\r|\n"


def _not_json(constant: str) -> None:
    raise json.JSONDecodeError("no JSON value", constant, 0)


def load_json(text: str) -> object:
    """The value of a JSON text; ``NaN`` and ``Infinity``, which Python would accept, are errors."""
    return json.loads(text, parse_constant=_not_json)


def error_elements(root: ET.Element) -> list[ET.Element]:
    """Every ``<error>`` element below the document root, in document order."""
    return [el for el in root.iter("error") if el is not root]


def parsed_records(fmt: str, text: str) -> Iterator[object]:
    """The records of a file in order; NDJSON lines are parsed only as far as they are read."""
    if fmt == "ndjson":
        yield from (load_json(line) for line in re.split(LINE_BREAK, text) if line.strip())
    elif fmt == "xml_errors":
        yield from xml_error_records(text)
    else:
        array = load_json(text)
        yield from array if isinstance(array, list) else [None]


def file_verdict(fmt: str | None, content: bytes | None) -> tuple[dt.date | None, str | None]:
    """``(event_date, None)`` for an accepted file, ``(None, reason)`` otherwise.

    The first record with a time decides; every record up to it must be an
    object.  The date counts as written: no offset is applied.
    """
    if fmt not in TIME_FIELDS:
        return None, UNSUPPORTED_TYPE
    if fmt == "json_gzip" and not content:
        return None, BAD_GZIP
    try:
        for record in parsed_records(fmt, _text(fmt, content or b"")):
            if not isinstance(record, dict):
                return None, MALFORMED
            if time := record.get(TIME_FIELDS[fmt]):
                return dt.datetime.fromisoformat(time.replace("Z", "")).date(), None
    except (OSError, EOFError, zlib.error):
        return None, BAD_GZIP
    except UnicodeDecodeError:
        return None, BAD_ENCODING
    except (json.JSONDecodeError, ET.ParseError, RecursionError):
        return None, MALFORMED
    except (ValueError, AttributeError, TypeError):  # not a date, or not even text
        return None, BAD_TIMESTAMP
    return None, NO_TIMESTAMP


def _text(fmt: str, content: bytes) -> str:
    return (gzip.decompress(content) if fmt == "json_gzip" else content).decode("utf-8")


def inflate_text(fmt: str | None, content: bytes | None) -> str | None:
    """The UTF-8 text of an accepted file, gunzipped for ``json_gzip``.

    Spark reads an array's elements as text, which would make a string that
    holds JSON look like an object; such strings get quotes of their own.
    """
    if content is None:
        return None
    text = _text(fmt, content)
    if fmt == "json_gzip":
        array = json.loads(text)
        if any(isinstance(element, str) for element in array):
            return json.dumps([json.dumps(element, ensure_ascii=False) if isinstance(element, str) else element
                               for element in array], ensure_ascii=False)
    return text


def xml_error_records(text: str | None) -> list[dict] | None:
    """The four source fields of every ``<error>`` element of a document.

    Values are the direct children's text with entities decoded and
    comments dropped; a missing child is None.
    """
    if text is None:
        return None
    root = ET.fromstring(text)
    return [{"errorTime": el.findtext("errorTime"), "clientIp": el.findtext("clientIp"),
             "errorCode": el.findtext("errorCode"), "service": el.findtext("service")}
            for el in error_elements(root)]
