"""Load tables from CSV files whose column types are not known in advance."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import RETAIL_TABLES

_WHOLE = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Inf(?:inity)?)\z"
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?\z"

#: What a column can be: its kind, the type that it is read as and the texts that this type takes.
#: The first one that takes all texts is the column's.
LADDER = (
    ("integer", "int", _WHOLE), ("integer", "bigint", _WHOLE), ("integer", "decimal(38,0)", _WHOLE),
    ("number", "double", _NUMBER), ("date", "date", _DATE), ("timestamp", "timestamp_ntz", _TIMESTAMP),
)

#: Tables whose files have no header, with their columns.
HEADERLESS = {"name_terms": ["term"]}


def read_texts(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """CSV files as text columns, values kept exactly; empty ones are null.

    Without ``columns``, every file has a header row.  Quoted values may hold
    commas, doubled quotes and line breaks, so a file is read by one task.
    """
    reader = (spark.read.option("header", columns is None).option("multiLine", True).option("escape", '"')
              .option("lineSep", "\n").option("mode", "FAILFAST"))
    if columns:
        reader = reader.schema(", ".join(f"`{c}` string" for c in columns))
    raw = reader.csv(path)
    return raw.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns])


def profile(texts: DataFrame) -> list[tuple[str, str, str, int, int]]:
    """``(column, kind, type, rows, nulls)`` per column, from all values in one pass."""
    def fits(name: str, kind: str, pattern: str) -> Column:
        value = F.col(f"`{name}`")
        return F.count_if(value.rlike(pattern) & value.try_cast(kind).isNotNull())

    found = texts.agg(F.count(F.lit(1)), *[
        F.struct(F.count(f"`{c}`"), *[fits(c, kind, pattern) for _, kind, pattern in LADDER]) for c in texts.columns]).first()
    report = []
    for name, (filled, *taken) in zip(texts.columns, found[1:]):
        kind, type_ = next(((k, t) for (k, t, _), n in zip(LADDER, taken) if n == filled > 0), ("string", "string"))
        report.append((name, kind, type_, found[0], found[0] - filled))
    return report


def load_csv_tables(spark: SparkSession, folder: str, names: str | Iterable[str] = "all") -> DataFrame:
    """Load the chosen tables from ``<folder>/<name>.csv``, each as a view under its name.

    ``names`` is ``"all"``, one name or several.  A column gets the narrowest
    type that takes all its values.  Returns one row per table and column with
    its ``kind``, ``n_rows`` and ``n_nulls``.
    """
    every = [*RETAIL_TABLES, *HEADERLESS]
    chosen = every if names == "all" else [names] if isinstance(names, str) else list(names)
    unknown = [n for n in chosen if n not in every]
    if unknown:
        raise KeyError(f"unknown tables {unknown}")
    report = []
    for table in chosen:
        texts = read_texts(spark, f"{folder.rstrip('/')}/{table}.csv", HEADERLESS.get(table))
        columns = profile(texts)
        texts.select(*[F.col(f"`{c}`").cast(type_).alias(c) for c, _, type_, _, _ in columns]).createOrReplaceTempView(table)
        report += [(table, c, kind, rows, nulls) for c, kind, _, rows, nulls in columns]
    return spark.createDataFrame(report, "table_name string, column_name string, kind string, n_rows long, n_nulls long")
