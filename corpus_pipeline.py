"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps with the
columns of ``documents``; the last one returns packed pieces.  :func:`run`
writes every stage's result to the shared folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import near, packing, quality, repeats, secrets
from shoplens.llm.jobs import BYTE_VOCABULARY, read_table, shuffle_width
from shoplens.llm.tables import written
from shoplens.llm.tokens import vocabulary_path


def _bare(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns in ``_rest``, out of the way of those that the operators add."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *rest).alias("_rest"))


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The rows of a :func:`_bare` table with a new text, and its length where the table has one."""
    docs = docs.select("doc_id", text.alias("text"), "_rest.*")
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    return docs.select(*columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, which tells rows apart by id and text."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the learned quality rules reject, and those without a word.

    Each row is judged by its own text, also where ids repeat or are null.
    Short documents stay: their labels are as good as those of long ones.
    """
    rows = _keyed(docs)
    labels = rows.select("doc_id", "_row").distinct().join(read_table(spark, data_dir, "labels"), "doc_id")
    judged, _ = quality.judge_documents(rows, labels, id_col="_row")
    good = judged.where("accepted and n_words > 0").select("_row").distinct()
    return rows.join(good, "_row", "left_semi").drop("_row")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group that shares 80 percent of its 5-word shingles.

    Ids play no part: rows with one id and different texts both stay, and rows
    without an id are compared like all others.
    """
    rows = _keyed(docs)
    kept = near.near_duplicates(rows, id_col="_row").where("kept").select("_row").distinct()
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of over 50 words, or of 400 bytes, that occur elsewhere; a document left empty goes.

    Words count as seven bytes at least, so that with the gaps between them 51
    words reach 400 bytes, however short they are.  A character cut in half by
    the edge of a passage goes with it.
    """
    left = F.col("remains").cast("string")
    text = F.when(F.is_valid_utf8(left), left).otherwise(F.replace(F.make_valid_utf8(left), F.lit("�"), F.lit("")))
    left_over = repeats.remove_repeats(_bare(docs), least_word=7).where(F.octet_length("remains") > 0)
    return _with_text(left_over, text, docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return _with_text(secrets.find_secrets(_bare(docs)), secrets.redact(F.col("text"), F.col("secrets")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary_path(BYTE_VOCABULARY), end_id=1, shards=shuffle_width(spark))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
