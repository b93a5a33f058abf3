"""Write the steps of a long job to files, from which the later ones go on."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders that this process has written and not yet deleted.
_OWN: set[str] = set()

#: Those that went into the result that is being made, see ``finished``.
_STEPS: ContextVar[tuple[str, ...]] = ContextVar("steps", default=())


def written(df: DataFrame, path: str) -> DataFrame:
    """``df``, written to the new folder ``path`` as Parquet and read again.

    Its shuffle files go as soon as it is written. Otherwise those of all steps would
    stay on disk until Spark's driver happens to collect its garbage. So ``df``
    itself should not be used again; it would be computed anew.
    """
    spark = df.sparkSession
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    _OWN.add(path)
    _STEPS.set((*_STEPS.get(), path))
    return spark.read.parquet(path)


def finished(make: Callable[[], DataFrame], path: str) -> DataFrame:
    """What ``make()`` returns, written to the new folder ``path``. The steps that it wrote on its way are deleted then."""
    outside = _STEPS.set(())
    try:
        result = written(make(), path)
        discard(result.sparkSession, *[step for step in _STEPS.get() if step != path and step in _OWN])
    finally:
        _STEPS.reset(outside)
    return result


def discard(spark: SparkSession, *paths: str) -> None:
    """Delete steps that nothing reads any more. Only folders that ``written`` made in this process can go."""
    for path in paths:
        if path not in _OWN:
            raise ValueError(f"{path} was not written here")
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        _OWN.discard(path)
