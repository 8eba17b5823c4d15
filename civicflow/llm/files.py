"""Binary files that tasks write to and read from the cluster's shared storage.

Paths are plain or URIs (``file:``, ``hdfs:``, ``s3:``, ...), as pyarrow resolves them.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def write_new(folder: str, stem: str, suffix: str, parts: list[bytes]) -> str:
    """Write ``parts`` as one new file in ``folder`` and return its path.

    Each call has its own name, so an attempt that is repeated or runs twice never touches the
    file of another; readers follow the paths that the finished job lists.
    """
    path = f"{folder.rstrip('/')}/{stem}-{uuid.uuid4().hex}{suffix}"
    system, inner = _resolve(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    with system.open_output_stream(inner, compression=None) as out:
        for part in parts:
            out.write(part)
    return path


def read_all(path: str) -> bytes:
    """The bytes of a whole file."""
    system, inner = _resolve(path)
    with system.open_input_stream(inner, compression=None) as source:
        return source.read()
