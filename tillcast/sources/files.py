"""File utilities built on the Hadoop FileSystem API, using Spark's configuration."""

import uuid

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Normalize a location to its fully qualified form, with a scheme and an absolute path."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.isFile(path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, join_path(folder, "_SUCCESS"))


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return bool(file_system.globStatus(path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding Spark's hidden entries, or [] if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a text file atomically by writing to a staging path and renaming it."""
    staging_path = join_path(folder, f"_{name}-{uuid.uuid4().hex}")
    file_system, path = _get_filesystem_and_path(spark, staging_path)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    commit_path(spark, staging_path, join_path(folder, name))


def commit_path(spark: SparkSession, draft: str, location: str) -> None:
    """Rename a staged file or folder to its final location, which must not already exist."""
    file_system, target = _get_filesystem_and_path(spark, location)
    if file_system.exists(target):
        raise FileExistsError(
            f"{location} exists already; is another job writing there?"
        )
    if not file_system.rename(_get_filesystem_and_path(spark, draft)[1], target):
        raise OSError(f"could not rename {draft} to {location}")


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only for temporary folders created by this process."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.delete(path, True)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
