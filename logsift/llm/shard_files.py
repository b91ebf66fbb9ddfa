"""Files that tasks write themselves, on any store that pyarrow can open.

A task writes under a name no other attempt uses and returns that name in its rows.  Only
names in a finished result count, so what a lost or repeated attempt leaves is never read.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file in ``folder`` and its path; the folder is made if need be."""
    store, base = _located(folder)
    store.create_dir(base, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", store.open_output_stream(f"{base}/{name}", compression=None)


def open_file(path: str) -> pa.NativeFile:
    """A file for random access."""
    store, base = _located(path)
    return store.open_input_file(base)
