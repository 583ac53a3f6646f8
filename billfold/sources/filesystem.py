"""File system utilities that use Spark's Hadoop client to support any configured file system."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, resolved against the cluster's default file system."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Use only for scratch tables from the current run."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.delete(hadoop_path, True)


def iter_file_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the file names in a folder using a paginated, non-recursive listing."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = filesystem.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if (entry := entries.next()).isFile():
            yield entry.getPath().getName()


def file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return sizes in bytes by entry name for a small folder, or ``{}`` if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return {entry.getPath().getName(): entry.getLen() for entry in entries}


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory as bytes."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, overwriting any existing file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file, or return an empty string if it does not exist."""
    return read_bytes(spark, path).decode() if exists(spark, path) else ""
