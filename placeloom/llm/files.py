"""Helpers for writing binary files from tasks to shared storage."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from placeloom.storage.files import Files


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder` and return its URI. Raise `FileExistsError` if it exists and is not empty."""
    files = Files(spark, folder)
    if files.any_entry(folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(folder)
    return files.uri(folder)


@contextmanager
def created(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to `uri` on success, so that task retries are safe."""
    file_system, path = pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
