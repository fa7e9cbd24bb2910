"""Repeated strings against a count of every window."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import repeats


def by_hand(rows, length):
    raws = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(r[k:k + length] for _, r in raws for k in range(len(r) - length + 1))
    out = []
    for i, r in raws:
        gone = set()
        for k in range(len(r) - length + 1):
            if seen[r[k:k + length]] > 1:
                gone.update(range(k, k + length))
        spans = sum(1 for k in gone if k - 1 not in gone)
        out.append((i, spans, len(gone), bytes(b for k, b in enumerate(r) if k not in gone)))
    return sorted(out)


def texts(rng):
    """Made-up texts with shared passages, copies, changed copies and long runs of one letter."""
    def noise(n):
        return "".join(rng.choices("abcdeé \n", k=n))

    passage, base = noise(130), noise(400)
    out = [None, "", "x" * 39, "x" * 40, "x" * 41, "y" * 500, base, base, base[:200] + "#" + base[200:]]
    out += [noise(rng.randint(0, 90)) + passage[rng.randint(0, 40):] + noise(rng.randint(0, 90)) for _ in range(25)]
    return out + [noise(300) for _ in range(10)] + [base[100:139], base[50:91]]


@pytest.mark.parametrize("block_bytes", [256 << 10, 400, 0])
def test_matches_every_window(spark, monkeypatch, block_bytes):
    """Also where blocks are so small that most keys, or all, are divided."""
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    rows = list(enumerate(texts(random.Random(block_bytes))))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, removed int")
    got = sorted((r.doc_id, len(r.removed), sum(s.end - s.start for s in r.removed), bytes(r.remains))
                 for r in repeats.remove_repeats(docs, 40).collect())
    assert got == by_hand(rows, 40)


def test_block_index_on_random_texts():
    rng = random.Random(2)
    for _ in range(60):
        parts = ["".join(rng.choices("ab", k=rng.randint(5, 9))) for _ in range(3)]
        rows = ["".join(rng.choices(parts, k=rng.randint(1, 6))).encode() for _ in range(rng.randint(1, 6))]
        rows = list(dict.fromkeys(rows))
        spans = repeats.repeated_in_block(rows, [1] * len(rows), 12)
        expected = by_hand([(i, r.decode()) for i, r in enumerate(rows)], 12)
        assert [(len(s), sum(b - a for a, b in s)) for s in spans] == [e[1:3] for e in expected]


def test_statistics_hold_the_longest_match_of_every_place():
    rng = random.Random(3)
    for _ in range(40):
        rows = ["".join(rng.choices("ab", k=rng.randint(1, 25))).encode() for _ in range(4)]
        suffixes = [row[i:] for row in rows for i in range(len(row))]
        longest = [max((len(os.path.commonprefix([s, t])) for j, t in enumerate(suffixes) if j != i), default=0)
                   for i, s in enumerate(suffixes)]
        data, sizes = np.frombuffer(b"".join(rows), np.uint8), np.array([len(r) for r in rows])
        begins = np.cumsum(sizes) - sizes
        samples = repeats.run_end_samples(data, begins, np.repeat((begins + sizes).astype(np.int32), sizes), 1)
        assert repeats.matching_statistics(len(data), *samples).tolist() == longest


def test_one_passage_in_thousands_of_surroundings(spark):
    """A made-up passage that one index block can't take with all that stands around it."""
    rng = random.Random(4)
    noise = lambda: "".join(rng.choices("abcdefgh ", k=420))
    passage = "".join(rng.choices("uvwxyz ", k=500))
    sides = [(noise(), noise()) for _ in range(6000)]

    def chance(strings):
        """How many first letters each string shares with any other."""
        order = sorted(range(len(strings)), key=strings.__getitem__)
        shared = [0, *(len(os.path.commonprefix([strings[a], strings[b]])) for a, b in zip(order, order[1:])), 0]
        return dict(zip(order, map(max, shared, shared[1:])))

    before, after = chance([a[::-1] for a, _ in sides]), chance([b for _, b in sides])
    docs = spark.createDataFrame([(i, a + passage + b) for i, (a, b) in enumerate(sides)], "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.removed] for r in repeats.remove_repeats(docs).select("doc_id", "removed").collect()}
    assert got == {i: [(420 - before[i], 920 + after[i])] for i in range(6000)}


def test_divided_keys_give_few_spans(spark, monkeypatch):
    """Made-up texts around a line that repeats itself: one span covers the lines, not one for each window."""
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 0)
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    lines = noise(20) * 60
    docs = spark.createDataFrame([(i, noise(60) + lines + noise(60)) for i in range(5)], "doc_id long, text string")
    found = repeats.repeated_spans(docs, 40).collect()
    assert len(found) == 5
    assert max(len(r.spans) for r in found) < 10


def test_chains_of_copies_cover_all_between():
    start, count = repeats.copy_chains(np.array([7, 5, 7, 5, 9, 9, 1, 7], np.uint64), 4)
    assert sorted(zip(start.tolist(), count.tolist())) == [(0, 3), (1, 3), (4, 2), (6, 1), (7, 1)]


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "z1" * 30), (1, "z1" * 30), (None, "q" * 30)], "doc_id long, text string")
    got = sorted(len(r.remains) for r in repeats.remove_repeats(docs, 40).collect())
    assert got == [0, 0, 30]
    assert repeats.remove_repeats(docs.limit(0), 40).count() == 0


def test_short_words_are_filled_up():
    wide, places = repeats.widened("a bcd, é", 3)
    assert wide == b"a\xff\xff bcd, \xc3\xa9\xff"
    assert places.tolist() == [0, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9]
    assert repeats.widened(None, 3)[0] == b""
