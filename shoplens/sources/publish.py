"""Write intermediate tables, and publish several tables as one run that can be repeated."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shoplens.session import job_dir

#: Spark's setting that removes a query's shuffle files when the query ends, not when its objects are collected.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query that is built and run inside as soon as it ends."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return the table read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    The shuffle files that made the table go as soon as it is written.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    with freed_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def published(spark: SparkSession, root: str, run: str) -> dict[str, DataFrame] | None:
    """The tables of a finished run, or None."""
    try:
        done = spark.read.schema("attempt string, name string").json(f"{root}/{run}/done")
        found = done.collect()
    except AnalysisException:
        return None
    first = min((r.attempt for r in found), default=None)
    return {r.name: spark.read.parquet(f"{root}/{run}/{r.attempt}/{r.name}")
            for r in found if r.attempt == first} or None


def publish(spark: SparkSession, root: str, run: str,
            build: Callable[[Callable[[str, DataFrame], DataFrame]], None]) -> dict[str, DataFrame]:
    """Write the tables of run ``run`` below ``root`` and return them as written.

    ``build`` is called with ``save(name, df)``, which writes one table and
    returns it read back, so that the next ones can start from it.

    ``run`` names the input, such as the night of a nightly load.  A finished
    run is returned as it is and not built again.  Each attempt writes to a
    folder of its own, and one small file that names its tables, written
    last, makes them all visible at once; readers never see what a crashed
    attempt left.
    """
    root = root.rstrip("/")
    found = published(spark, root, run)
    if found is not None:
        return found
    attempt, names = uuid.uuid4().hex, []

    def save(name: str, df: DataFrame) -> DataFrame:
        path = f"{root}/{run}/{attempt}/{name}"
        df.write.mode("errorifexists").parquet(path)
        names.append((attempt, name))
        return spark.read.parquet(path)

    build(save)
    (spark.createDataFrame(names, "attempt string, name string").coalesce(1)
     .write.mode("append").json(f"{root}/{run}/done"))
    return published(spark, root, run)
