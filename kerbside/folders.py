"""Read-only directory utilities backed by the Hadoop FileSystem that Spark uses for each path."""

import re
from urllib.parse import quote

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = set("*?[]{}\\")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including the scheme."""
    return _resolve(spark, path)[1].toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a URI that Arrow filesystems accept."""
    return quote(re.sub(r"^s3[an]:", "s3:", qualify_path(spark, path)), safe=":/@")


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def names(spark: SparkSession, folder: str) -> list[str]:
    """List the directory entries visible to Spark, sorted by name. Return an empty list for a file or missing path."""
    filesystem, hadoop_path = _resolve(spark, folder)
    if not filesystem.isDirectory(hadoop_path):
        return []
    # Fetch all entries as one string, since a JVM round trip costs far more than listing an entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    entries = f",{listing[1:-1]}".split(f",{hadoop_path.toString()}/")[1:]
    if len(entries) != len(paths):
        entries = [path.getName() for path in paths]
    return sorted(name for name in entries if not name.startswith(("_", ".")))


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers match the path literally."""
    return "".join(
        f"\\{character}" if character in _GLOB_CHARACTERS else character
        for character in path
    )


def require_non_glob_path(path: str) -> str:
    """Return ``path``, raising ``ValueError`` if it contains glob characters."""
    if literal(path) != path:
        raise ValueError(
            f"Spark would read {path} as a pattern rather than as a folder"
        )
    return path


def size_in_bytes(spark: SparkSession, path: str) -> int:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()
