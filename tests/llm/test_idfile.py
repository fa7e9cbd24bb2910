"""Bit packing round trips, random access and file order."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import idfile, tokens

WORDS = tokens.vocabulary_path("word_bpe_49k.json")


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 32), st.data())
def test_round_trip_at_any_width(bits, data):
    ids = np.array(data.draw(st.lists(st.integers(0, 2 ** bits - 1), max_size=50)), np.uint32)
    packed = idfile.pack_ids(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    start = data.draw(st.integers(0, len(ids)))
    count = data.draw(st.integers(0, len(ids) - start))
    assert idfile.unpack_ids(packed, bits, start, count).tolist() == ids[start:start + count].tolist()


def test_files_keep_order_and_ids(spark, tmp_path):
    rows = [(7, "the cat"), (2, None), (5, ""), (2, "a dog"), (None, "x"), (9, "word " * 2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    idfile.write_ids(docs, f"{tmp_path}/ids", WORDS, end_id=2, shards=3)
    got = idfile.read_ids(spark.read.parquet(f"{tmp_path}/ids")).orderBy("start").collect()
    tokenizer, _ = tokens.load_tokenizer(WORDS)
    texts = {(d, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (2,)) for d, t in rows}
    assert {(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got} == texts
    assert [r.doc_id for r in got] == [None, 2, 2, 5, 7, 9]
    sizes = [len(r.ids) // 4 for r in got]
    assert [r.start for r in got] == [sum(sizes[:i]) for i in range(len(sizes))]


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    idfile.write_ids(docs, f"{tmp_path}/none", WORDS, end_id=2, shards=3)
    assert idfile.read_ids(spark.read.parquet(f"{tmp_path}/none")).count() == 0
