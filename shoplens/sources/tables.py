"""Fixed schemas for the retail tables and lazy loaders.

Tables are read with a declared schema, so opening a table reads only file
footers; Catalyst then prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

SCHEMAS: dict[str, T.StructType] = {
    "customers": T.StructType([
        T.StructField("customerid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("citystatezip", T.StringType()),
        T.StructField("birthdate", T.DateType()),
        T.StructField("phone", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
    ]),
    "store_orders": T.StructType([
        T.StructField("orderid", T.LongType()),
        T.StructField("customerid", T.LongType()),
        T.StructField("ordered", T.TimestampNTZType()),
        T.StructField("shipped", T.TimestampNTZType()),
        T.StructField("items", T.LongType()),
        T.StructField("total", MONEY),
    ]),
    "order_items": T.StructType([
        T.StructField("orderid", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("unit_price", MONEY),
    ]),
    "products": T.StructType([
        T.StructField("sku", T.StringType()),
        T.StructField("desc", T.StringType()),
        T.StructField("wholesale_cost", MONEY),
        T.StructField("dims_cm", T.StringType()),
    ]),
    "name_terms": T.StructType([
        T.StructField("term", T.StringType()),
    ]),
    "customer_csv_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "web_purchases": T.StructType([
        T.StructField("purchaseid", T.LongType()),
        T.StructField("customerid", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("bought", T.TimestampNTZType()),
    ]),
}

#: The four tables every analysis draws on.
RETAIL_TABLES = ("customers", "store_orders", "order_items", "products")

#: Column order of a customer record, shared by the CSV update files.
CUSTOMER_COLUMNS = [f.name for f in SCHEMAS["customers"].fields]


def read_table(spark: SparkSession, data_dir: str, name: str,
               fmt: str = "parquet", prefix: str = "") -> DataFrame:
    """Read ``<data_dir>/<prefix><name>.<fmt>`` with its fixed schema.

    ``fmt`` is ``parquet`` (or any Spark file format) or ``csv``; CSV files
    have a header row and are bound by column name."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    path = f"{data_dir.rstrip('/')}/{prefix}{name}.{fmt}"
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return csv_scan(spark, path, schema)
    return reader.format(fmt).load(path).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class RetailTables:
    """A lazy bundle of retail tables opened from one folder.

    Attribute access (``t.customers``) opens a table on first use; nothing is
    read until an action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 frames: dict[str, DataFrame] | None = None, fmt: str = "parquet", prefix: str = ""):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self.prefix = prefix
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self.data_dir is None:
                raise AttributeError(f"table {name!r} was not supplied")
            self._frames[name] = read_table(self.spark, self.data_dir, name, self.fmt, self.prefix)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def names(self) -> list[str]:
        return sorted(self._frames)

    def with_table(self, name: str, df: DataFrame) -> "RetailTables":
        """A copy of the bundle with ``name`` replaced by ``df``."""
        frames = dict(self._frames)
        frames[name] = df
        return RetailTables(self.spark, self.data_dir, frames, self.fmt, self.prefix)


def load_tables(spark: SparkSession, data_dir: str,
                names: str | Iterable[str] = "all", fmt: str = "parquet",
                prefix: str = "") -> RetailTables:
    """Open the chosen tables by name: ``"all"``, one name or a list of names,
    from ``<data_dir>/<prefix><name>.<fmt>``.

    Unknown names and other selector types raise, so a typo fails at once
    instead of at the first action.
    """
    if isinstance(names, str):
        chosen = list(RETAIL_TABLES) if names == "all" else [names]
    elif isinstance(names, (list, tuple, set, frozenset)):
        chosen = list(names)
    else:
        raise TypeError("names must be 'all', a table name or a list of names")
    for name in chosen:
        if not isinstance(name, str) or name not in SCHEMAS:
            raise KeyError(f"unknown table {name!r}")
    bundle = RetailTables(spark, data_dir, fmt=fmt, prefix=prefix)
    for name in chosen:
        getattr(bundle, name)
    return bundle


def register_views(tables: RetailTables, names: Iterable[str] | None = None) -> list[str]:
    """Register the bundle's tables as temporary views for SQL users."""
    chosen = list(names) if names is not None else tables.names()
    for name in chosen:
        tables[name].createOrReplaceTempView(name)
    return chosen


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header row and bind columns by header name.

    A doubled quote inside a quoted field is one quote, and quoted fields may
    hold line breaks, so a file is read by one task.  With a ``schema``,
    values are read as text and cast by column name, so the files may order
    their columns freely; a value that does not fit its type fails the job.
    Without one, Spark infers each column's type from all values.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .option("mode", "FAILFAST").option("inferSchema", schema is None).csv(path))
    if schema is None:
        return raw
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                        for f in schema.fields])


def wordlist_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless one-column word list as a ``term`` column."""
    return (spark.read.option("header", False).csv(path)
            .select(F.col("_c0").alias("term")))


def table_load_report(tables: RetailTables, names: Iterable[str] | None = None) -> DataFrame:
    """Register the chosen tables as views and report what was loaded: one row
    per table with its column count and row count (a scan of each table)."""
    chosen = register_views(tables, names)
    spark = tables.spark
    parts = [spark.table(name).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), F.lit(len(tables[name].columns)).alias("n_columns"),
                     "n_rows") for name in chosen]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


RETAIL_TABLE_LOAD_SQL = """
SELECT 'customers' AS table_name, 9 AS n_columns, count(*) AS n_rows FROM customers
UNION ALL SELECT 'store_orders', 6, count(*) FROM store_orders
UNION ALL SELECT 'order_items', 4, count(*) FROM order_items
UNION ALL SELECT 'products', 4, count(*) FROM products
"""
