"""Direct binary file I/O from Spark tasks, on a shared mount, HDFS or an object store.

Each task attempt writes to unique file names, so nothing is overwritten. A file is committed only once it is listed
in a manifest. Spark commits that table from successful attempts only, so losing an executor is safe.
"""

import re
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

_BUFFER_BYTES = 2**20


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's URI as qualified by Spark, so that tasks agree on relative or scheme-less paths."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )


def generate_file_name(suffix: str) -> str:
    """Return a file name that is unique across tasks and attempts."""
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
