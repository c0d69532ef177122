"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Errors other than "not found" are propagated."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def folder_sizes(spark: SparkSession, parent: str) -> dict[str, int]:
    """Return the size in bytes of each subdirectory of ``parent``, keyed by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, parent)
    subdirs = (
        status.getPath()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )
    return {path.getName(): fs.getContentSummary(path).getLength() for path in subdirs}


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file, failing if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def try_claim_folder(spark: SparkSession, directory: str, marker_name: str) -> bool:
    """Create ``directory`` with an empty marker file; return False if another writer claimed it.

    The directory is staged under an underscore-prefixed name and then renamed. A rename never
    overwrites a non-empty directory: it either fails or moves the source inside the target.
    """
    staging_dir = f"{directory.rpartition('/')[0]}/_{uuid4().hex}"
    create_file(spark, f"{staging_dir}/{marker_name}")
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.rename(_resolve_hadoop_path(spark, staging_dir)[1], hadoop_path)
    if not fs.exists(hadoop_path):
        raise OSError(f"{staging_dir} could not be renamed to {directory}.")
    return exists(spark, f"{directory}/{marker_name}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def delete_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories this run named and created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


class TemporaryFolder:
    """A temporary directory that is deleted on application exit, or earlier by `remove`."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
