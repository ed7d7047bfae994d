"""Directory listing and small marker file utilities for any file system that Spark can access."""

import logging
import os
import re
import uuid
from collections.abc import Callable
from functools import cache, reduce

from py4j.java_gateway import JavaObject, JVMView
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

# File systems that update a directory's modification time whenever an entry is added or removed.
TIMED_FOLDER_SCHEMES = ("file", "hdfs", "viewfs")


@cache
def _get_java_callable(jvm: JVMView, *names: str) -> Callable:
    """Return a Java class or static method. Cached because each lookup takes several JVM calls."""
    return reduce(getattr, names, jvm)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = _get_java_callable(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_dir(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory that the caller has just created under a unique name."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.delete(hadoop_path, True)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Hadoop and Spark treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_matching_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, relative to `directory`."""
    filesystem, hadoop_path = resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    statuses = filesystem.globStatus(hadoop_path)
    if not statuses:
        return []
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(path.split("/")[-depth:])
        for path in _extract_status_paths(spark, statuses)
    )


def get_dir_modification_times(
    spark: SparkSession, directory: str, pattern: str
) -> dict[str, int] | None:
    """Return matching subdirectories' modification times from one listing, or None on object stores, which lack them."""
    filesystem, hadoop_path = resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    if filesystem.getUri().getScheme() not in TIMED_FOLDER_SCHEMES:
        return None
    statuses = filesystem.globStatus(hadoop_path)
    if not statuses:
        return {}
    names = (path.rpartition("/")[2] for path in _extract_status_paths(spark, statuses))
    return {name: status.getModificationTime() for name, status in zip(names, statuses)}


def _extract_status_paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    """Extract the paths from a `FileStatus` array in bulk, to avoid a costly JVM call per entry."""
    paths = _get_java_callable(
        spark._jvm, "org.apache.hadoop.fs.FileUtil", "stat2Paths"
    )(statuses)
    return (
        _get_java_callable(spark._jvm, "scala.Predef", "genericWrapArray")(paths)
        .mkString("\n")
        .split("\n")
    )


def get_data_size_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of the non-hidden files in a directory."""
    filesystem, hadoop_path = resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/[^._]*"
    )
    return sum(status.getLen() for status in filesystem.globStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file. A crash may leave a partial file, so use this only for caches."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    _write(filesystem.create(hadoop_path, True), text)


def _write(stream: JavaObject, text: str) -> None:
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    except Py4JJavaError as error:
        raise OSError(f"{path} can't be read") from error
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file, raising `FileExistsError` if it already exists.

    Exactly one concurrent writer succeeds on HDFS and on local file systems with hard links. Object
    stores have no atomic rename, so writes to them must be serialized.
    """
    filesystem, target = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    _write(filesystem.create(temp_path, False), text)
    try:
        if not _claim(filesystem, temp_path, target):
            raise FileExistsError(path)
    finally:
        filesystem.delete(temp_path, False)


def _claim(filesystem: JavaObject, temp_path: JavaObject, target: JavaObject) -> bool:
    """Publish a temp file as `target` unless it exists. Prefer a hard link locally, where a rename would overwrite."""
    if filesystem.getUri().getScheme() == "file":
        try:
            os.link(
                *(
                    filesystem.makeQualified(path).toUri().getPath()
                    for path in (temp_path, target)
                )
            )
            return True
        except FileExistsError:
            return False
        except OSError as error:
            logger.debug(
                "No hard link to %s, so it is renamed: %s", target.toString(), error
            )
    return not filesystem.exists(target) and filesystem.rename(temp_path, target)
