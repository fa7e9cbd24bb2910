"""Customer update files: raw CSV lines parsed into typed customer rows.

Every file starts with a header naming the nine customer columns in its own
order; values bind by those names.  Parsing is built from Spark string
functions, so each line is handled inside the JVM and one bad line never
fails the job: it goes to quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import trim_space
from shoplens.sources.tables import CUSTOMER_COLUMNS, SCHEMAS

# A comma and the field behind it.  Possessive loops need no stack, however
# long a quoted field is; one that is not closed properly ends at the next comma.
_FIELD = r'(?s),(?:"[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
# A well-formed field: text that does not start with a quote, or a quoted
# field whose inner quotes are doubled.
_FIELD_OK = r'(?s)\A(?:(?!").*+|"[^"]*+(?:""[^"]*+)*+")\z'
_INTEGER = r"\A[+-]?[0-9]+\z"
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"

TYPED_COLUMNS = ["file_name", "line_no", *CUSTOMER_COLUMNS]


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    text = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)


def label_customer_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its nine raw values and a quarantine reason.

    Headers (line 1 of each file) are joined to their file's lines by
    ``file_name``; there is one header row per file.  Blank lines and lines
    equal to their header get the reason ``skip`` (neither output nor
    quarantined); invalid lines get a reason; valid lines get null.
    """
    lines = lines.dropDuplicates(["file_name", "line_no"])
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    return label_headed_lines(lines.join(headers, "file_name", "left"))


def label_headed_lines(lines: DataFrame) -> DataFrame:
    """:func:`label_customer_lines` for lines that have their file's ``header`` beside them."""
    body = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", "line", F.col("header").alias("_header"), F.split("header", ",").alias("_names"))
    fields = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(_FIELD), F.lit(0))
    body = body.withColumn("_fields", F.transform(fields, lambda f: f.substr(F.lit(2), F.length(f))))
    raw = {c: F.get(F.col("_fields"), F.array_position(F.col("_names"), c).cast("int") - 1)
           for c in CUSTOMER_COLUMNS}
    body = body.select("file_name", "line_no", "line", "_header", "_names", "_fields",
                       *[_unquote(v).alias(c) for c, v in raw.items()])
    header_ok = F.forall(F.array(*[F.lit(c) for c in CUSTOMER_COLUMNS]),
                         lambda c: F.array_contains(F.col("_names"), c))
    reason = (F.when(trim_space("line") == "", "skip")
              .when(F.col("line") == F.col("_header"), "skip")
              .when(F.col("_header").isNull(), "no_header")
              .when(~header_ok, "bad_header")
              .when(F.size("_fields") != len(CUSTOMER_COLUMNS), "field_count")
              .when(~F.forall("_fields", lambda f: f.rlike(_FIELD_OK)), "bad_quoting")
              .when(F.col("customerid").isNull() | ~F.col("customerid").rlike(_INTEGER)
                    | F.col("customerid").try_cast("bigint").isNull(), "bad_customerid")
              .when(F.col("birthdate").isNotNull()
                    & (~F.col("birthdate").rlike(_DATE)
                       | F.try_to_date(F.col("birthdate"), "yyyy-MM-dd").isNull()), "bad_birthdate")
              .when(F.col("lat").isNotNull() & ~F.col("lat").rlike(_DECIMAL), "bad_lat")
              .when(F.col("long").isNotNull() & ~F.col("long").rlike(_DECIMAL), "bad_long"))
    return body.withColumn("reason", reason).drop("_header", "_names", "_fields")


def typed_customer_rows(labelled: DataFrame) -> DataFrame:
    """Valid lines as typed customer rows, text kept exactly."""
    types = {f.name: f.dataType for f in SCHEMAS["customers"].fields}
    valid = labelled.where(F.col("reason").isNull())
    cols = []
    for c in CUSTOMER_COLUMNS:
        if c == "birthdate":
            cols.append(F.try_to_date(F.col(c), "yyyy-MM-dd").alias(c))
        else:
            cols.append(F.col(c).cast(types[c]).alias(c))
    return valid.select("file_name", "line_no", *cols)


def quarantined_lines(labelled: DataFrame) -> DataFrame:
    """Invalid lines with file_name, line_no, the raw line and the reason."""
    return (labelled.where(F.col("reason").isNotNull() & (F.col("reason") != "skip"))
            .select("file_name", "line_no", "line", "reason"))


def ingest_customer_csv(lines: DataFrame, typed_path: str, quarantine_path: str) -> DataFrame:
    """Parse, write the typed table and the quarantine table (both new
    paths), and return the typed rows as written."""
    labelled = label_customer_lines(lines)
    typed_customer_rows(labelled).write.mode("errorifexists").parquet(typed_path)
    quarantined_lines(labelled).write.mode("errorifexists").parquet(quarantine_path)
    return lines.sparkSession.read.parquet(typed_path)
