"""Cuts against an exhaustive search, and packed pieces against whole texts."""

from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import packing, tokens

BYTES = tokens.vocabulary_path("byte_bpe_50k.json")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 8), st.integers(0, 5)), min_size=1, max_size=9))
def test_cuts_are_optimal(steps):
    ends = np.cumsum([s for s, _ in steps])
    penalties = np.array([p for _, p in steps])

    def cost(cuts):
        starts = [0, *cuts[:-1]]
        if any(c - s > 8 for s, c in zip(starts, cuts)):
            return float("inf")
        return sum(8 - (c - s) + penalties[ends.tolist().index(c)] for s, c in zip(starts, cuts))

    every = [[e for i, e in enumerate(ends[:-1].tolist()) if mask >> i & 1] + [int(ends[-1])]
             for mask in range(2 ** (len(ends) - 1))]
    assert cost(packing.choose_cuts(ends, penalties, 8)) == min(map(cost, every))


def test_every_id_is_in_one_piece(spark):
    rows = [(i, "The cat sat. A dog ran!\n" * (i % 7)) for i in range(60)]
    rows += [(3, "again"), (100, None), (101, "x" * 5000), (102, "no stop " * 3000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string")
    pieces = packing.pack_documents(docs, BYTES, end_id=1, window=256, shards=2, span=1000).collect()
    tokenizer, _ = tokens.load_tokenizer(BYTES)
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
                for i, t in rows if i != 3}
    found, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert len(p.ids) == 4 * p.length > 0
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
        if p.doc_id != 3:
            assert p.doc_tokens == len(expected[p.doc_id])
    assert {k: v for k, v in found.items() if k != 3} == expected
    filled = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
        filled += end
    assert filled > 0.9 * 256 * len(sequences)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, BYTES, end_id=1).count() == 0
