"""Near-duplicate components against a comparison of all pairs."""

import random
import re

import pyarrow as pa

from shoplens.llm import near
from tests.test_graph import union_find


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def by_hand(rows, width, percent=80):
    sets = {i: shingles(t, width) for i, t in rows}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    parts = union_find(links)
    return {i: (len(sets[i]), parts.get(i, i), parts.get(i, i) == i) for i in ids}


def family(rng, size, changes):
    """Made-up texts that each differ from one base in up to ``changes`` words."""
    words = [f"w{rng.randint(0, 9999)}" for _ in range(120)]
    for _ in range(size):
        copy = list(words)
        for _ in range(rng.randint(0, changes)):
            copy[rng.randrange(len(copy))] = f"v{rng.randint(0, 9999)}"
        yield " ".join(copy)


def test_components_match_all_pairs(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "one", "a b", "A  b\n", "É a b c", "é a b c", "x " * 5000]
    texts += [*family(rng, 60, 12), *family(rng, 20, 3), *["same text here again and again"] * 30]
    texts += [" ".join(f"u{rng.randint(0, 99999)}" for _ in range(40)) for _ in range(20)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near.near_duplicates(docs, width=4).collect()}
    assert got == by_hand(rows, 4)


def test_empty_table_and_repeated_ids(spark):
    docs = spark.createDataFrame([(4, "a b c"), (4, "a b c"), (None, "a b c"), (2, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near.near_duplicates(docs).collect())
    assert got == [(0, 4, False), (2, 2, True), (4, 4, True), (4, 4, True)]
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_null_id_links_near_copies(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(None, " ".join(words)), (5, " ".join(words[1:])), (7, " ".join(words[2:])), (9, "something else")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in near.near_duplicates(docs).collect()}
    assert got == {(None, 5), (5, 5), (7, 5), (9, 9)}


def test_slices_of_a_column():
    texts = pa.array(["é a B c", None, "x y z", "É f g h i"] * 5)
    whole, part = near.shingle_sets(texts, 3), near.shingle_sets(texts.slice(6, 9), 3)
    assert [s.tolist() for s in whole[6:15]] == [s.tolist() for s in part]


def test_large_batches_are_sketched_in_slices():
    """A task's memory follows the slice, not the number of rows that arrive together."""
    texts = pa.array([f"{i} " * 50_000 for i in range(10, 100)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), texts], ["id", "text"])
    slices = list(near.sketch_batches([batch], 4, "id"))
    assert max(s.num_rows for s in slices) * 150_000 <= 4 << 20
    assert [i for s in slices for i in s.column("id").to_pylist()] == list(range(len(texts)))
