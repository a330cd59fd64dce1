"""Byte access to shared storage from inside Spark tasks, by URI (local, S3, GCS, HDFS)."""

from __future__ import annotations

import re

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path within it. ``file:`` URIs and plain paths are local."""
    local = re.sub(r"^file:/*", "/", uri)
    if "://" in local:
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), local


def create_file(uri: str):
    """Open ``uri`` for writing bytes, making its folder first."""
    system, path = locate(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_file(uri: str):
    """Open ``uri`` for reading at any position."""
    system, path = locate(uri)
    return system.open_input_file(path)
