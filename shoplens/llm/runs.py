"""Find passages that repeat a stretch of words over and over.

In a run of period ``q`` that holds four periods, every word occurs at least
four times.  So a word that is rarer within a segment is in no run there and
splits it, which makes other words rarer in turn.  Ordinary prose falls apart
in a few rounds.  Only the segments that survive are searched lag by lag, and
a lag needs a look at every ``q``-th word only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoplens.llm.tokens import bounded_slices, filled_texts

#: Periods that a run holds, and its least number of words.
PERIODS, SHORTEST = 4, 6
#: Parts of two periods at which a likely run is compared before it is measured.
_PARTS = np.array([0.13, 0.37, 0.61, 0.83, 1.09, 1.31, 1.57, 1.79])


def dense_segments(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches in which each word occurs ``PERIODS`` times.

    ``codes`` has the words of all texts as integers, ``sizes`` their number in each text.
    """
    at, segment = np.arange(len(codes)), np.repeat(np.arange(len(sizes)), sizes)
    kinds = int(codes.max(initial=0)) + 1
    while len(at):
        _, word, count = np.unique(segment * kinds + codes[at], return_inverse=True, return_counts=True)
        stay = count[word] >= PERIODS
        before, at, segment = len(at), at[stay], segment[stay]
        segment = np.cumsum(np.concatenate([[0], (np.diff(at) != 1) | (np.diff(segment) != 0)]))[:len(at)]
        stay = np.bincount(segment)[segment] >= SHORTEST if len(at) else stay[:0]
        at, segment = at[stay], segment[stay]
        if len(at) == before:
            edges = np.flatnonzero(np.diff(segment)) + 1
            return at[np.concatenate([[0], edges])], at[np.concatenate([edges, [before]]) - 1] + 1
    return at, at


def _agreement(words: np.ndarray, lag: int, at: int) -> tuple[int, int]:
    """The stretch around ``at`` in which each word equals the one ``lag`` later."""
    start, end, step = at, at, 64
    while end + lag < len(words):
        same = words[end:end + step][:len(words) - lag - end] == words[end + lag:end + lag + step]
        if not same.all():
            end += int(same.argmin())
            break
        end, step = end + len(same), step * 2
    step = 64
    while start > 0:
        low = max(0, start - step)
        same = (words[low:start] == words[low + lag:start + lag])[::-1]
        if not same.all():
            start -= int(same.argmin())
            break
        start, step = low, step * 2
    return start, end


def scan_lags(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in one segment, by period.

    Where a run holds four periods, three multiples of the lag in a row agree
    with the next one.  A stretch known from a shorter period is not looked at again.
    """
    runs: list[tuple[int, int, int]] = []
    long_: list[tuple[int, int, int]] = []
    for lag in range(1, len(words) // PERIODS + 1):
        steps = words[::lag]
        same = steps[1:] == steps[:-1]
        hits = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * lag
        if not len(hits):
            continue
        long_ = [r for r in long_ if r[1] >= PERIODS * lag]
        for start, length, period in long_:
            if lag % period == 0:
                hits = hits[(hits < start) | (hits + 3 * lag >= start + length)]
        for part in _PARTS:
            shifted = hits + int(part * lag)
            hits = hits[words[shifted] == words[shifted + lag]]
        done = -1
        for hit in hits.tolist():
            if hit >= done:
                start, done = _agreement(words, lag, hit)
                known = any(r[:2] == (start, done + lag - start) for r in long_)
                if done + lag - start >= max(SHORTEST, PERIODS * lag) and not known:
                    runs.append((start, done + lag - start, lag))
                    long_.append(runs[-1])
    return runs


def text_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, parted by ASCII white space, and their number in each text."""
    lists = pc.ascii_split_whitespace(filled_texts(texts))
    words = lists.flatten()
    filled = pc.not_equal(words, "")
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return words.filter(filled), np.diff(before[lists.offsets.to_numpy()])


def text_runs(words: pa.Array, sizes: np.ndarray) -> list[tuple[int, int, int, int]]:
    """``(text, start, length, period)`` of all runs, sorted; starts count from the text's first word."""
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    found = []
    for start, end in zip(*(x.tolist() for x in dense_segments(codes, sizes))):
        text = int(np.searchsorted(begins, start, "right")) - 1
        found += [(text, start + s - int(begins[text]), n, p) for s, n, p in scan_lags(codes[start:end])]
    return sorted(found, key=lambda r: (r[0], r[1], r[3]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row.

    ``runs`` has the ``start``, ``length`` and ``period``, in words, of every
    stretch of words that repeats with a smallest period, is at least
    ``PERIODS`` periods and ``SHORTEST`` words long and is not part of a longer
    one with that period.  It is sorted by start, then period.  ``collapsed``
    has the text's words, joined by one space, without those that follow the
    first period of a run.

    Null and empty texts have no runs and an empty ``collapsed``.  All other
    columns stay, but earlier ones of these two names are replaced.
    """
    columns = [c for c in docs.columns if c not in ("runs", "collapsed")]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches):
        for batch in bounded_slices(batches, "text", 8 << 20):
            words, sizes = text_words(batch.column("text"))
            begins = np.cumsum(sizes) - sizes
            runs: list[list[dict]] = [[] for _ in sizes]
            dropped = np.zeros(len(words) + 1, np.int64)
            for text, start, length, period in text_runs(words, sizes):
                runs[text].append({"start": start, "length": length, "period": period})
                dropped[begins[text] + start + period] += 1
                dropped[begins[text] + start + length] -= 1
            kept = np.cumsum(dropped)[:-1] == 0
            offsets = np.concatenate([[0], np.cumsum(kept)])[np.append(begins, len(words))]
            lists = pa.ListArray.from_arrays(offsets.astype(np.int32), words.filter(pa.array(kept)).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(runs, kind), pc.binary_join(lists, " ")],
                [*columns, "runs", "collapsed"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in columns)
    return docs.select(*columns).mapInArrow(
        run, f"{fields}runs array<struct<start:long,length:long,period:long>>, collapsed string")
