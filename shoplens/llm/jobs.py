"""Ready-made jobs ``(spark, data_dir) -> DataFrame`` with standing parameters.

Each applies one operator to a whole table and adds digest columns, so that a
result can be compared without moving texts around.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, classifier, idfile, near, packing, pages, quality, repeats, secrets, urls, vectors
from shoplens.llm.tokens import vocabulary_path
from shoplens.session import job_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def id_count(ids: str) -> Column:
    """Number of 32-bit ids in a binary column."""
    return (F.octet_length(ids) / 4).cast("long")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids and report what the files hold."""
    path = job_dir(spark, "token-ids")
    idfile.write_ids(read_table(spark, data_dir, "documents"), path,
                     vocabulary_path(WORD_VOCABULARY), end_id=2, shards=shuffle_width(spark))
    return idfile.read_ids(spark.read.parquet(path)).select(
        "doc_id", "start", id_count("ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every token of all documents in sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"),
                                    vocabulary_path(BYTE_VOCABULARY), end_id=1,
                                    shards=shuffle_width(spark))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents by merge rounds and decode them again."""
    coded = bpe.encode_documents(read_table(spark, data_dir, "documents"),
                                 vocabulary_path(WORD_VOCABULARY))
    return coded.select("doc_id", id_count("ids").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by the base rule and by rules learned from the labels."""
    judged, _ = quality.judge_documents(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")


URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's url.  The number in its path names the labelled document."""
    table = read_table(spark, data_dir, "pages")
    article = F.regexp_extract(urls.path_of(F.col("url")), r"/([0-9]{1,18})(\D|$)", 1)
    labels = table.select("page_id", article.try_cast("bigint").alias("doc_id"))
    good = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    return urls.judge_urls(table, labels.join(good, "doc_id").drop("doc_id"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in all documents; counts and a digest cover the base rules."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("secrets", lambda x: x["order"] < len(secrets.BASE_RULES))

    def count(kind):
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(rule.kind) for rule in secrets.BASE_RULES]
    return found.select("doc_id", *counts,
                        F.sha2(secrets.span_list(base).cast("binary"), 256).alias("base_sha256"),
                        secrets.span_list(F.col("secrets")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share at least 80 percent of their 4-word shingles."""
    return near.near_duplicates(read_table(spark, data_dir, "documents"), width=4)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every string of 400 bytes that occurs twice from all documents."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("remains", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("remains").cast("string")).alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return pages.extract_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings of one label whose cosine is at least 0.93."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings"), least=0.93)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality; a third of the ids is held out from the labels learned."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("good"))
    return classifier.score_documents(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
