"""The findings of several investigations side by side."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def case_report(customers: DataFrame, clues: Sequence[tuple[str, DataFrame]], path: str) -> DataFrame:
    """Write and return every customer that an investigation points to, with the number of clues against each.

    ``clues`` has each investigation's name and its result with a
    ``customerid``; they are numbered from 1.
    """
    found = [result.select(F.lit(i).alias("clue"), F.lit(name).alias("query"), "customerid").distinct()
             for i, (name, result) in enumerate(clues, 1)]
    named = reduce(DataFrame.unionByName, found)
    totals = named.groupBy("customerid").agg(F.count("*").alias("n_clues"))
    report = named.join(totals, "customerid").join(customers.select("customerid", "name", "phone"), "customerid")
    report.select("clue", "query", "customerid", "name", "phone", "n_clues").write.mode("errorifexists").parquet(path)
    return customers.sparkSession.read.parquet(path)
