"""Files that tasks write to and read from the cluster's shared folder.

``pyarrow.fs`` opens local, HDFS, S3 and GCS locations alike.  A task writes
under a name of its own, so a repeated or speculative attempt never touches the
file of another one; only files named in the result of a finished task are read.
"""

from __future__ import annotations

import uuid
from typing import Any

from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("/") else uri.replace("file:", "file://", 1))


def create(folder: str, suffix: str) -> tuple[str, Any]:
    """A new file in ``folder``: its location and the open stream."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = _located(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_for_reading(uri: str) -> Any:
    system, path = _located(uri)
    return system.open_input_file(path)
