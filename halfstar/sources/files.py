"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is not a directory."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    file_system, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file. Not atomic: readers may see empty or stale contents."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a file under ``paths`` is added, removed or rewritten.

    Reads only file metadata, not contents, and covers the files visible to Spark's readers.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    n_files, checksum = listing.agg(F.count("*"), digest).first()
    return f"{n_files} files, checksum {checksum}"
