"""File-system calls made on the Spark driver through Hadoop's ``FileSystem``.

They touch directory metadata only (existence, listing, renames), never row
data, so they work the same on HDFS, object stores and local disks.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fsys = _path(spark, path)
    return bool(fsys.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fsys = _path(spark, path)
    fsys.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a directory; the parent of ``dst`` is created; an existing ``dst`` fails."""
    s, fsys = _path(spark, src)
    d, _ = _path(spark, dst)
    if fsys.exists(d):
        raise FileExistsError(f"{dst} already exists")
    fsys.mkdirs(d.getParent())
    if not fsys.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (none if it does not exist)."""
    p, fsys = _path(spark, path)
    if not fsys.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fsys.listStatus(p) if st.isDirectory())


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the data files directly under ``path``, in name order."""
    p, fsys = _path(spark, path)
    if not fsys.exists(p):
        return []
    names = [st.getPath().toString() for st in fsys.listStatus(p)
             if st.isFile() and not st.getPath().getName().startswith(("_", "."))]
    return sorted(names)


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme included)."""
    p, fsys = _path(spark, path)
    return fsys.makeQualified(p).toString()


def unescape(name: str) -> str:
    """A partition value from its escaped directory name."""
    return unquote(name)
