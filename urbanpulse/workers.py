"""Running Python over Arrow batches inside Spark tasks."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_HOME = str(Path(__file__).resolve().parents[1])


def share_package(spark: SparkSession) -> None:
    """Lets Python workers import this package.

    Workers of a local session search the folder the driver imported the
    package from.  On a cluster the package is installed on the executors or
    sent with ``--py-files``; the extra folder does no harm there.
    """
    environment = spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "")
    if _HOME not in known.split(":"):
        environment["PYTHONPATH"] = f"{known}:{_HOME}".lstrip(":")


def map_batches(df: DataFrame, function, schema) -> DataFrame:
    """``df.mapInArrow`` whose workers can import this package."""
    share_package(df.sparkSession)
    return df.mapInArrow(function, schema)
