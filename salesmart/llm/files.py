"""Executor-side file I/O for formats that Spark has no writer for.

Each task attempt writes to a unique file name, and a manifest table committed by Spark lists the
files from successful attempts. Readers use the manifest, so a lost executor leaves at worst an
orphaned file. Folders are URIs supported by ``pyarrow.fs``, such as ``file``, ``hdfs``, ``s3`` and
``gs``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


@lru_cache(maxsize=16)
def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
    return (
        fs.LocalFileSystem(use_mmap=True)
        if filesystem.type_name == "local"
        else filesystem
    ), path


def create_file(folder: str, subfolder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file; return its path relative to ``folder`` and an output stream."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(f"{path}/{subfolder}")
    relative_path = f"{subfolder}/{uuid4().hex}{suffix}"
    return relative_path, filesystem.open_output_stream(
        f"{path}/{relative_path}", compression=None
    )


def open_file(folder: str, relative_path: str) -> pa.NativeFile:
    """Open a file for random access. Local files are memory-mapped for zero-copy reads."""
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{relative_path}")


def read_range(folder: str, file: str, offset: int, length: int) -> bytes:
    with open_file(folder, file) as source:
        return source.read_at(length, offset)
