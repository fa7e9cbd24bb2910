"""Merge rounds against the tokenizers library on odd and random texts."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import bpe, tokens

WORDS = tokens.vocabulary_path("word_bpe_49k.json")
BYTES = tokens.vocabulary_path("byte_bpe_50k.json")
ODD = ["", " ", None, "aaaa aaaaaaa banana", "ΟΔΟΣ Σ İstanbul", "x<|endoftext|>y  <|startoftext|>",
       "don't  we'll\n\n 12345 ***!!", "é ́a  b  c", "tab\t\tand\r\nline \n end  ",
       "日本語 テスト 🙂🙂", "a" * 3000, "the the the"]

text = st.text(st.sampled_from("abtheTH 'sé\n\t .!1 ́Σ🙂\x1c\x85"), max_size=40)


def library(path, texts):
    tokenizer, _ = tokens.load_tokenizer(path)
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def split(ids, sizes):
    return [p.tolist() for p in np.split(ids, np.cumsum(sizes)[:-1])]


def check(texts):
    table = bpe.load_merges(WORDS)
    expected = library(WORDS, texts)
    ids, sizes = bpe.encode_column(pa.array(texts, pa.string()), table)
    assert split(ids, sizes) == expected
    tokenizer, _ = tokens.load_tokenizer(WORDS)
    assert bpe.decode_column(ids, sizes, table).to_pylist() == [
        tokenizer.decode(e, skip_special_tokens=False) for e in expected]
    for path in (WORDS, BYTES):
        assert split(*tokens.encode_column(pa.array(texts, pa.string()), path)) == library(path, texts)


def test_odd_texts():
    check(ODD)


def test_slices_of_a_column():
    table = bpe.load_merges(WORDS)
    column = pa.array(ODD * 3, pa.string()).slice(7, 20)
    for path, got in ((WORDS, bpe.encode_column(column, table)), (WORDS, tokens.encode_column(column, WORDS)),
                      (BYTES, tokens.encode_column(column, BYTES))):
        assert split(*got) == library(path, column.to_pylist())


@settings(max_examples=300, deadline=None)
@given(st.lists(text, min_size=1, max_size=4))
def test_random_texts(texts):
    check(texts)


def test_documents_frame(spark):
    rows = [(1, "the cat", "x"), (1, "the cat", "y"), (2, None, "z"), (3, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.decoded) for r in bpe.encode_documents(docs, WORDS).collect()}
    cat = tuple(library(WORDS, ["the cat"])[0])
    assert got == {(1, cat, "the</w> cat</w>"), (2, (), ""), (3, (), "")}
    assert bpe.encode_documents(docs.limit(0), WORDS).count() == 0


def test_memory_does_not_grow_with_the_column():
    line = "the cat sat on a mat and saw words " * 600
    peaks = []
    for count in (600, 1800):
        texts = pa.array([line] * count)
        default = pa.default_memory_pool()
        pool = pa.proxy_memory_pool(default)
        pa.set_memory_pool(pool)
        try:
            ids, sizes = tokens.encode_column(texts, BYTES)
        finally:
            pa.set_memory_pool(default)
        peaks.append(pool.max_memory() - texts.nbytes)
        once = tokens.load_tokenizer(BYTES)[0].encode(line, add_special_tokens=False).ids
        assert set(sizes.tolist()) == {len(once)}
        assert np.array_equal(ids.reshape(count, -1), np.broadcast_to(np.array(once, np.uint32), (count, len(once))))
    # A copy of the column itself is all that a longer one adds.
    assert peaks[1] < 1.3 * peaks[0]
