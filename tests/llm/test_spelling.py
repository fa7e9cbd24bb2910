"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shoplens.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(texts, least_length=5, least_count=3):
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    words = {w: n for w, n in Counter(runs).items() if n >= least_count and len(w) >= least_length}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    return {tuple(r) for r in spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()}


def test_variants_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", "  ", "1 2 3", "Straße", "hello helo hello Helo hallo " * 3, "aaaaaa aaaaa aaaaaaa " * 4]
    texts += ["".join(rng.choices("abé", (6, 2, 1), k=rng.randint(4, 8))) for _ in range(3000)]
    texts += ["wordword" * 200, "wordword" * 200 + "s", "wordword" * 200 + "s"] * 3
    want = by_hand(texts)
    assert sum(row[4] for row in want) > 500 and any(row[1] != row[2] for row in want if row[1])
    assert found(spark, texts) == want


def test_frequent_words_gather_their_variants(spark):
    """One word holds most occurrences, and thousands of words differ from it by one letter."""
    letters = [chr(c) for c in [*range(97, 123), *range(0xE0, 0xFF)]]
    word = "merchandise"
    variants = sorted({word[:i] + c + word[i + k:] for i in range(len(word) + 1) for c in letters for k in (0, 1)} - {word})
    texts = [" ".join([word] * 5000), *[" ".join(variants)] * 3]
    rows = found(spark, texts)
    assert len(rows) == len(variants) + 1
    assert all(row[2] == word for row in rows)
    assert next(r for r in rows if r[0] == word)[4] == sum(one_edit(word, v) for v in variants)


def test_no_words(spark):
    assert found(spark, []) == set() == found(spark, [None, "", "abc"])
    docs = spark.createDataFrame([("one",)], "text string").where(F.lit(False))
    assert spelling_variants(docs).count() == 0
