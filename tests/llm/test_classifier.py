"""The classifier on labels that it has not seen."""

import random

import numpy as np

from shoplens.llm.classifier import SLOTS, ngram_slots, score_documents


def test_slots_count_each_ngram():
    slots, counts, ends = ngram_slots(["a b a b", None, "", "a", "b &&", "a" * 1000])
    assert ends.tolist() == [5, 5, 5, 6, 9, 10]
    # a, b, "a b", "b a" and two words that come again after one word between.
    assert sorted(counts[:5].tolist()) == [1, 2, 2, 2, 2]
    assert slots[5] in slots[:5] and slots.max() < SLOTS
    assert [len(x) for x in ngram_slots([])] == [0, 0, 0]


def made_up(rng, good):
    words = [f"{rng.choice(['re', 'un', 'in'])}{rng.choice(['port', 'form', 'act'])}{rng.randint(0, 99)}"
             for _ in range(rng.randint(3, 80))]
    return " ".join(words) if good else " | ".join(words)


def test_held_out_labels(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, i % 4 > 0), i % 4 > 0) for i in range(1200)]
    rows += [(None, "no id", None), (5000, None, None), (5001, "", None), (5002, "x " * 200_000, None), rows[0]]
    docs = spark.createDataFrame([(i, t, 1.5) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(g)) for i, _, g in rows if i is not None and i % 3 and g is not None]
                                   + [(None, 1), (7000, 1), (3, None)], "doc_id long, good int")
    got = {r.doc_id: r.score for r in score_documents(docs, labels).collect()}
    held = [(got[i] >= 0.5) == g for i, _, g in rows if g is not None and i % 3 == 0]
    assert np.mean(held) > 0.98
    assert got[5000] == got[5001] and all(0 <= s <= 1 for s in got.values())
    assert score_documents(docs, labels).count() == len(rows)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, good int")
    assert score_documents(docs, labels).collect()[0].score == 0.5
    assert score_documents(docs.where("false"), labels).count() == 0
