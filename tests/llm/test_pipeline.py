"""The corpus pipeline on a small made-up corpus with made-up credentials."""

import random

import numpy as np

import corpus_pipeline
from shoplens.llm import tokens


def test_stages_in_order(spark, tmp_path):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n)) + "."
    passage = prose(120)
    texts = {i: prose(80) for i in range(60)}
    texts[1] = texts[0] + " more"
    texts[2], texts[3] = passage + " Second " + prose(100), "Third " + prose(100) + passage
    texts[4] += " api_key = 'abcd1234efgh' é"
    texts |= {100 + i: prose(80).replace(" ", "*** ") for i in range(60)} | {200: "", 201: None}
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i in texts if i < 200], "doc_id long, quality int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    assert {p.doc_id for p in pieces} == set(range(60)) - {1}
    tokenizer, _ = tokens.load_tokenizer(tokens.vocabulary_path("byte_bpe_50k.json"))
    kept = {}
    for p in pieces:
        kept[p.doc_id] = kept.get(p.doc_id, []) + np.frombuffer(p.ids, "<u4").tolist()
    text = {i: tokenizer.decode(ids[:-1]) for i, ids in kept.items()}
    assert text[5] == texts[5]
    assert "Second" in text[2] and passage[50:90] not in text[2] + text[3]
    assert text[4].endswith(" [SECRET]' é")


def test_passages_of_short_words_are_cut(spark):
    rng = random.Random(7)
    prose = lambda n, low, high: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(low, high))) for _ in range(n))
    passage, brief = prose(51, 1, 3), prose(40, 2, 6)
    own = [prose(60, 4, 9) for _ in range(5)]
    texts = [f"{own[0]} ({passage}). {own[1]}", f"{passage}\n{own[2]}", f"{own[3]} {brief}.", f"{brief}, {own[4]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert left == {0: f"{own[0]} (). {own[1]}", 1: f"\n{own[2]}", 2: texts[2], 3: texts[3]}


def test_stages_judge_rows_and_keep_other_columns(spark, tmp_path):
    """Repeated and null ids, and columns named like those that the operators add."""
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n)) + "."
    good, other, bare = prose(80), prose(80), prose(80)
    rows = [(1, good), (1, prose(80).replace(" ", "*** ")), (2, other), (2, good + " more"), (None, bare), (None, None), (3, "")]
    rows += [(10 + i, prose(80)) for i in range(60)] + [(100 + i, prose(80).replace(" ", "*** ")) for i in range(60)]
    docs = spark.createDataFrame([(i, t, "s", 1, "r") for i, t in rows],
                                 "doc_id long, text string, secrets string, removed int, remains string")
    spark.createDataFrame([(i, int(i < 100)) for i, _ in rows if i and i >= 10], "doc_id long, quality int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "secrets", "removed", "remains"]
    left = [(r.doc_id, r.text) for r in docs.where("doc_id is null or doc_id < 10").collect()]
    first = next(t for i, t in left if t.startswith(good))
    assert sorted(left, key=str) == sorted([(1 if first == good else 2, first), (2, other), (None, bare)], key=str)
    assert docs.select("secrets", "removed", "remains").distinct().collect() == [("s", 1, "r")]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
