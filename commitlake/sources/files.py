"""File system utilities for any Hadoop-compatible file system that Spark can access."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, independent of the working directory and default file system."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match a glob pattern, in descending order."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = filesystem.globStatus(hadoop_path) or []
    return (
        statuses[index].getPath().toString() for index in reversed(range(len(statuses)))
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target exists."""
    filesystem, target_path = _get_filesystem_and_path(spark, target)
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    if not filesystem.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def replace(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, overwriting any existing target. Atomic where the file system supports it."""
    hadoop, (filesystem, target_path) = (
        spark._jvm.org.apache.hadoop.fs,
        _get_filesystem_and_path(spark, target),
    )
    if not filesystem.exists(target_path):
        move(spark, source, target)
        return
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        filesystem.getUri(), filesystem.getConf()
    )
    context.rename(_get_filesystem_and_path(spark, source)[1], target_path, options)


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file, failing if it exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class ManagedFolder:
    """A folder created and owned by this process. The library only deletes folders of this kind."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._filesystem, self._location = _get_filesystem_and_path(spark, path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._location)

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._filesystem.deleteOnExit(self._location)
