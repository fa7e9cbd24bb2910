"""Secret spans against Python's regular expressions.  All credentials are made up for the test."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.llm import secrets

PATTERNS = [
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
TEXTS = [None, "", "token=token: abcdefgh", "API_KEY = 'abc/123456' é🙂 password:\"hunter22\"", "apikey=short",
         "AKIA" + "Z9" * 10 + " AKIASHORT", "0" * 23, "x" + "ab12" * 8 + "g" + "f" * 24, "secret==abcdef=",
         "ſecret=abcdefgh toKen=abcdefgh", "token=abcdefgh" * 3 + "\n" + "token = abcdefgh\n" * 50]


def expected(text):
    spans = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "")
                  if len(m[group]) >= least]
    return ",".join(s for *_, s in sorted(spans))


def test_trigram_queries():
    queries = secrets.mandatory_trigrams(secrets.BASE_RULES[0].pattern)
    assert frozenset({"api", "key"}) in queries and frozenset({"tok", "oke", "ken"}) in queries
    assert secrets.mandatory_trigrams("AKIA[A-Z0-9]+") == [frozenset({"aki", "kia"})]
    assert not all(secrets.mandatory_trigrams("[0-9a-f]{24,}"))
    assert not all(secrets.mandatory_trigrams("(abc)?[0-9]"))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(
    ["token", "secret", "PassWd", "=", ":", " ", '"', "'", "abcdef", "AKIA", "A1B2C3D4E5F6G7H8", "é", "0123456789ab"]),
    max_size=12).map("".join), min_size=50, max_size=50))
def test_spans_match_python(spark, texts):
    texts = texts + TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = secrets.find_secrets(docs, secrets.BASE_RULES).select(
        "doc_id", secrets.span_list(F.col("secrets"))).collect()
    assert dict(map(tuple, got)) == {i: expected(t) for i, t in enumerate(texts)}


def test_more_rules_null_ids_and_redaction(spark):
    rows = [(None, "see gho_" + "a1B2" * 9 + " end", 1), (5, "token=abcdef" + "0" * 30 + " é", 2),
            (5, "plain", 3), (None, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secret_no int")
    got = secrets.find_secrets(docs).withColumn("clean", secrets.redact(F.col("text"), F.col("secrets")))
    assert {r.secret_no: r.clean for r in got.collect()} == {
        1: "see [SECRET] end", 2: "[SECRET] é", 3: "plain", 4: None}
    assert secrets.find_secrets(docs.limit(0)).count() == 0
