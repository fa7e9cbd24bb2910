"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_difference(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows that only one version has, with ``change``, ``side`` and ``changed_columns``.

    Rows are equal when all columns are, nulls included, and repeated rows
    count: a row that one version has twice more comes twice.  ``change`` is
    ``changed`` where both sides have rows of the key left over, else ``added``
    or ``removed``.  ``changed_columns`` names the columns, in table order, whose
    least or greatest value differs between the left-over rows of a changed
    key; with one row on each side those are the columns that differ.
    """
    columns = before.columns
    both = before.withColumn("_n", F.lit(-1)).unionByName(after.select(*columns).withColumn("_n", F.lit(1)))
    left = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    old = F.col("_n") < 0

    def ends(side, name):
        # A struct keeps null among the values that are compared.
        value = F.when(side, F.struct(F.col(f"`{name}`")))
        return F.struct(F.min(value), F.max(value))

    differs = [F.when(~ends(old, c).eqNullSafe(ends(~old, c)), F.lit(c)) for c in columns if c != key]
    keys = left.groupBy(F.col(key).alias("_key")).agg(
        (F.bool_or(old) & F.bool_or(~old)).alias("_both"), F.array_compact(F.array(*differs)).alias("_columns"))
    change = F.when(F.col("_both"), "changed").when(old, "removed").otherwise("added")
    return (left.join(keys, left[key].eqNullSafe(keys["_key"]))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_n"))))
            .select(change.alias("change"), F.when(old, "before").otherwise("after").alias("side"),
                    F.when(F.col("_both"), F.col("_columns")).alias("changed_columns"), *columns))
