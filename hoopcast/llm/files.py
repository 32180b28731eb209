"""Files of formats that Spark has no writer for, written and read by tasks.

Every attempt of a task writes a file of its own name, and only the rows of
attempts that succeed reach the manifest, so a lost executor leaves at most
a file that nothing names.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from hoopcast.session import fresh_path


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused folder below the shared folder, for one run's files."""
    return fresh_path(spark, name)


def open_output(folder: str, stem: str, suffix: str):
    """(path, open stream) of a new file in ``folder``, a path or a URI."""
    path = f"{folder}/{stem}-{uuid.uuid4().hex[:12]}{suffix}"
    system, inner = fs.FileSystem.from_uri(path)
    system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return path, system.open_output_stream(inner, compression=None)


def open_input(path: str):
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)
