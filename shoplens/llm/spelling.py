"""Group the spelling variants of a corpus's words.

Every word is a path in two tries: its prefixes are nodes of the forward trie,
its suffixes nodes of the reversed one.  A pair of nodes on either side of a
skipped letter stands for the word without that letter, and a pair that meets
between two letters for the word itself.  Words with a common pair differ by
one replaced, deleted or inserted letter, and all such words have one.

A group of words with a common pair has at most one word per letter of the
alphabet, and one more.  It gives each of its words a count and a best
neighbour, never a list of pairs.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.near import mix
from shoplens.llm.tables import written
from shoplens.llm.tokens import bounded_slices

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Distinct words that a task counts before it passes them on.
COUNTED = 100_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, letters: str = LETTERS, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``(word, n)`` for the runs of letters in all texts, with A-Z as a-z."""
    pattern = re.compile(letters)

    def run(batches):
        seen: Counter[str] = Counter()

        def counts():
            kept = [w for w in seen if len(w) >= least_length]
            return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array([seen[w] for w in kept], pa.int64())],
                                              ["run", "n"])

        for batch in bounded_slices(batches, "text", 4 << 20):
            for text in batch.column("text").to_pylist():
                seen.update(pattern.findall(text or ""))
                if len(seen) > COUNTED:
                    yield counts()
                    seen.clear()
        yield counts()

    return (docs.select("text").mapInArrow(run, "run string, n long")
            .groupBy(F.translate("run", _UPPER, _UPPER.lower()).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def trie_pairs(words: list[str]) -> dict[str, np.ndarray]:
    """All pairs of trie nodes of the words: ``owner``, ``before``, ``after``, ``skips`` and ``first``.

    A node's number is a 64-bit hash of the letters on its path, so that tasks
    agree on it without a common table.  ``skips`` marks pairs with a letter
    between the nodes, and ``first`` those where that letter does not repeat
    the one before it: deleting any letter of "ll" gives the same word, which
    counts once.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    place = np.arange(len(letters)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(sizes, default=0), _BASE)]))
    marks = mix(letters + np.uint64(1))

    def sums(weights):
        return np.concatenate([[np.uint64(0)], np.cumsum(marks * weights)])

    owner = np.repeat(np.arange(len(words)), sizes + 1)
    at = np.arange(len(owner)) - owner
    forward, backward = sums(powers[place]), sums(powers[np.repeat(sizes, sizes) - 1 - place])
    before = mix(forward[at] - forward[starts[owner]] + (at - starts[owner]).astype(np.uint64))
    after = mix(backward[ends[owner]] - backward[at] + (ends[owner] - at).astype(np.uint64))
    inner = np.flatnonzero(at < ends[owner])
    first = (place == 0) | np.concatenate([[True], letters[1:] != letters[:-1]])[:len(letters)]
    return {
        "owner": np.concatenate([owner, owner[inner]]),
        "before": np.concatenate([before, before[inner]]).view(np.int64),
        "after": np.concatenate([after, after[inner + 1]]).view(np.int64),
        "skips": np.arange(len(owner) + len(inner)) >= len(owner),
        "first": np.concatenate([np.zeros(len(owner), bool), first]),
    }


def _pairs(words: DataFrame) -> DataFrame:
    """A row for each word and pair of trie nodes."""
    def run(batches):
        for batch in bounded_slices(batches, "word", 1 << 18):
            pairs = trie_pairs(batch.column("word").to_pylist())
            owner = pa.array(pairs.pop("owner"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("word").take(owner), batch.column("n").take(owner), *map(pa.array, pairs.values())],
                ["word", "n", *pairs])

    return words.select("word", "n").mapInArrow(
        run, "word string, n long, before long, after long, skips boolean, first boolean")


def group_neighbours(before: np.ndarray, after: np.ndarray, skips: np.ndarray,
                     first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows with neighbours in their group, the number of these and the row of the best one.

    Rows are sorted by group, those that skip a letter first, better words
    ahead.  A row may come twice: for words of its length, and for the one
    without the letter.
    """
    new = np.concatenate([[True], (before[1:] != before[:-1]) | (after[1:] != after[:-1])])
    top = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    n_skips = np.bincount(group, skips, len(top)).astype(np.int64)
    longer = np.flatnonzero(skips & first)
    n_longer, best_longer = np.bincount(group[longer], minlength=len(top)), np.zeros(len(top), np.int64)
    best_longer[group[longer[::-1]]] = longer[::-1]
    # The word itself, if it is there, is the last of its group.
    whole = np.append(top[1:], len(new)) - 1
    replaced = np.flatnonzero(skips & (n_skips[group] > 1))
    deleted = longer[~skips[whole[group[longer]]]]
    inserted = whole[~skips[whole] & (n_longer > 0)]
    owner = group[replaced]
    return (np.concatenate([replaced, deleted, inserted]),
            np.concatenate([n_skips[owner] - 1, np.ones(len(deleted), np.int64), n_longer[group[inserted]]]),
            np.concatenate([top[owner] + (replaced == top[owner]), whole[group[deleted]], best_longer[group[inserted]]]))


def neighbours(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` for words with others one edit away.

    ``best`` has the most frequent neighbour's ``n``, negated, and its ``word``.
    """
    keys = ["before", "after"]

    def run(batches):
        for batch in whole_groups(batches, keys):
            rows, near, best = group_neighbours(*(batch.column(c).to_numpy(zero_copy_only=False)
                                                  for c in (*keys, "skips", "first")))
            word, n = batch.column("word"), batch.column("n")
            yield pa.RecordBatch.from_arrays([word.take(pa.array(rows)), pa.array(near), n.take(pa.array(best)),
                                              word.take(pa.array(best))], ["word", "n_near", "n", "other"])

    return (_pairs(words).repartition(*keys).sortWithinPartitions(*keys, F.desc("skips"), F.desc("n"), "word")
            .mapInArrow(run, "word string, n_near long, n long, other string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("n")).alias("n"), F.col("other").alias("word"))).alias("best")))


def whole_groups(batches, keys: list[str]):
    """Cut sorted Arrow batches anew, so that rows with equal ``keys`` are in one batch."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        last = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch.column(key).to_numpy()
            last |= values != values[-1:]
        cut = int(np.flatnonzero(last)[-1]) + 1 if last.any() else 0
        if cut:
            yield batch.slice(0, cut)
        rest = batch.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def follow(links: DataFrame) -> DataFrame:
    """``(word, root)``: where each word's chain of forms ends.

    Every round doubles the steps taken; as each form is more frequent than the
    word before it, there are few.
    """
    ends = written(links.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = written(ends.join(onward, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"),
                               F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if ends.where("moved").isEmpty():
            return ends.select("word", "root")
        ends = ends.select("word", "root")


def spelling_variants(docs: DataFrame, letters: str = LETTERS, least_length: int = 5, least_count: int = 3,
                      ratio: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of all texts.

    Words are runs of ``letters``, with A-Z as a-z, of at least ``least_length``
    letters and ``least_count`` occurrences.  A word's ``form`` is the most
    frequent word one edit away (of equal ones the first in code-point order),
    if it occurs at least ``ratio`` times as often; its ``root`` is the end of
    the chain of forms, or the word itself.  Null texts and other columns play
    no part; repeated rows count each time, and an empty table has no words.
    """
    words = written(count_words(docs, letters, least_length, least_count), "spelling-words")
    found = written(
        words.join(neighbours(words), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best")).alias("best")), "spelling-neighbours")
    roots = follow(found.where("best IS NOT NULL").select("word", F.col("best.word").alias("form")))
    return found.join(roots, "word", "left").select(
        "word", F.col("best.word").alias("form"), F.coalesce("root", "word").alias("root"),
        "n", "n_near", (-F.col("best.n")).alias("form_n"))
