"""Find long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes belongs to its least hashed 16-byte gram, so
equal windows meet under one key wherever they are.  Stretches of windows with
the same key form segments of a few hundred bytes, and equal segments are kept
once with their count.  The segments that share a key with others go into
run-length indexes of bounded size: the Burrows-Wheeler transform of a block,
with a sample at each run end that says how far the text there matches another.
Inside a run each match is the one before it less a byte, so a stream over the
text gets the matching statistics of all places from the samples.

A passage with thousands of surroundings gives one key more segments than a
block takes.  The windows of such a key are divided by where the gram lies in
them and by the bytes that all windows with the gram there have in common.
Different surroundings part in this way, and each group fits a block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.near import mix
from shoplens.llm.tables import written
from shoplens.llm.tokens import bounded_slices

GRAM = 16
#: Grams of widened texts are longer, so that they still span three words.
WIDE_GRAM = 24
#: Segment bytes that an index block takes, so that sorting stays in the processor's cache; keys with more are divided.
BLOCK_BYTES = 256 << 10
#: Places of the gram that windows may differ in under one key: any, then fewer, then one.
PLACES = (None, 24, 1)
_SPANS = "array<struct<start:int,end:int>>"
#: Letters and digits by their UTF-8 bytes; all bytes beyond ASCII count as letters.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Fills up short words; UTF-8 never has this byte.
_FILL = 255


def widened(text: str | None, least_word: int) -> tuple[bytes, np.ndarray | None]:
    """The text's bytes with each word filled up to ``least_word`` bytes.

    The second value has the place of every byte, and of the end, in the text
    as it was; fill bytes have that of their word's end.  It is None if nothing
    is filled up.
    """
    raw = (text or "").encode()
    if least_word <= 1:
        return raw, None
    data = np.frombuffer(raw, np.uint8)
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    copies = np.ones(len(data), np.int64)
    copies[ends - 1] += np.maximum(least_word - (ends - starts), 0)
    wide = np.full(copies.sum(), _FILL, np.uint8)
    places = np.repeat(np.arange(1, len(data) + 1), copies)
    at = np.cumsum(copies) - copies
    wide[at] = data
    places[at] -= 1
    return wide.tobytes(), np.append(places, len(data))


def window_keys(data: np.ndarray, length: int, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """The least gram hash inside each window of ``length`` bytes, and all gram hashes."""
    eights = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(np.uint64).ravel()
    grams = mix(eights[:len(data) - gram + 1])
    for i in range(8, gram, 8):
        grams = mix(grams + eights[i:i + len(grams)])
    width, count = length - gram + 1, len(data) - length + 1
    padded = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(grams)] = grams
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, 1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1:width - 1 + count]), grams


def _document(id_col: str) -> Column:
    """Identifies a row by its id and text; equal rows have equal results."""
    return F.xxhash64(F.col(id_col).cast("string"), "text")


def common_keys(data: np.ndarray, keys: np.ndarray, grams: np.ndarray, length: int, places: int) -> np.ndarray:
    """Finer keys for windows of one key: a digest of the bytes that windows with the gram near there share.

    ``places`` is how many neighbouring places of the gram count as one.
    """
    at = np.flatnonzero(grams == keys[0])
    windows = np.arange(len(keys))
    gram = at[np.searchsorted(at, windows)]
    nearest = (gram - windows) // places * places
    farthest = np.minimum(nearest + places - 1, length - (len(data) - len(grams) + 1))
    begin, end = gram - nearest, gram - farthest + length
    first = np.flatnonzero(np.concatenate([[True], (begin[1:] != begin[:-1]) | (nearest[1:] != nearest[:-1])]))
    raw = data.tobytes()
    digests = np.array([xxhash.xxh3_64_intdigest(raw[a:b], seed=n + 1) for a, b, n in
                        zip(begin[first].tolist(), end[first].tolist(), nearest[first].tolist())], np.uint64)
    return np.repeat(digests, np.diff(np.append(first, len(keys))))


def window_stretches(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of each stretch with one key."""
    start = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    return start, np.diff(np.append(start, len(keys)))


def copy_chains(keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First window, and number of windows up to the last, of each chain of copies.

    Windows with one key are copies.  Those of a chain overlap or touch, so that
    together they cover all bytes from the first to the last.
    """
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], (ordered[1:] != ordered[:-1]) | (np.diff(order) > length)]))
    last = np.append(first[1:], len(order)) - 1
    return order[first], order[last] - order[first] + 1


def _segments(texts: DataFrame, length: int, gram: int, places: int | None, read: Callable) -> DataFrame:
    """``(doc, n, key, digest, start, windows, again)`` per stretch of windows with one key.

    ``texts`` has ``doc``, ``n`` and ``text``, which ``read`` turns into bytes.
    ``again`` tells that the key's gram recurs inside the stretch, as it must
    where a stretch repeats itself.  If ``places`` is 1, windows with one key
    are equal: a row is a chain of copies, and the digest is that of one.
    """
    def run(batches):
        for batch in bounded_slices(batches, "text"):
            rows, keys, digests, starts, counts, again = [], [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                raw = read(text)
                if len(raw) < length:
                    continue
                data = np.frombuffer(raw, np.uint8)
                least, grams = window_keys(data, length, gram)
                key = least if places is None else common_keys(data, least, grams, length, places)
                start, count = window_stretches(key) if places != 1 else copy_chains(key, length)
                size = count if places != 1 else np.ones_like(count)
                digests += [xxhash.xxh3_64_intdigest(raw[s:s + n + length - 1]) - 2 ** 63
                            for s, n in zip(start.tolist(), size.tolist())]
                again += [np.count_nonzero(grams[s:s + n + length - gram] == least[s]) > 1
                          for s, n in zip(start.tolist(), count.tolist())]
                rows.append(np.full(len(start), row))
                keys.append(key[start].view(np.int64))
                starts.append(start)
                counts.append(count)
            join = lambda parts: pa.array(np.concatenate(parts) if parts else [], pa.int64())
            row = join(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(row), batch.column("n").take(row), join(keys), pa.array(digests, pa.int64()),
                 join(starts), join(counts), pa.array(again, pa.bool_())],
                ["doc", "n", "key", "digest", "start", "windows", "again"])

    return texts.select("doc", "n", "text").mapInArrow(
        run, f"doc {texts.schema['doc'].dataType.simpleString()}, n long, key long, digest long, start long, "
             "windows long, again boolean")


def suffix_order(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions of ``data`` in the order of the suffixes up to their segment's end.

    ``ends`` holds each position's segment end.  Equal suffixes go by position.
    Ranks of doubling prefix length settle the order; only ties are sorted again.
    """
    n = len(data)
    first = np.zeros(n, np.int64)
    left = ends - np.arange(n, dtype=np.int32)
    for i in range(7):
        first <<= 9
        inside = np.flatnonzero(left > i)
        first[inside] |= data[inside + i].astype(np.int64) + 1
    order = np.argsort(first, kind="stable").astype(np.int32)
    first = first[order]
    fresh = np.concatenate([[True], first[1:] != first[:-1]])
    del first, left
    slots, reach = np.arange(n, dtype=np.int32), 7
    rank = np.empty(n, np.int32)
    while True:
        # A suffix ranks as the first slot of its group of ties.
        heads = np.maximum.accumulate(np.where(fresh, np.arange(len(slots), dtype=np.int32), 0))
        rank[order[slots]] = slots[heads]
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        slots = slots[tied]
        if not len(slots):
            return order
        at = order[slots]
        after = at + reach
        # Beyond its end a suffix is below all others, and distinct.
        second = np.where(after < ends[at], rank[np.minimum(after, n - 1)].astype(np.int64) + n, at)
        both = rank[at] * np.int64(2 * n) + second
        sort = np.argsort(both, kind="stable")
        order[slots] = at[sort]
        both = both[sort]
        fresh = np.concatenate([[True], both[1:] != both[:-1]])
        reach *= 2


#: Pairs of suffixes that are compared at once.
PAIRS = 16_384


def _common(data: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and at ``b``."""
    return np.concatenate([np.zeros(0, np.int32), *(
        _common_slice(data, ends, a[i:i + PAIRS], b[i:i + PAIRS]) for i in range(0, len(a), PAIRS))])


def _common_slice(data: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    room = np.minimum(ends[a] - a, ends[b] - b)
    size, open_ = np.zeros(len(a), np.int32), np.arange(len(a))
    step = np.arange(64, dtype=np.int32)
    while len(open_):
        x, y = a[open_] + size[open_], b[open_] + size[open_]
        same = (data[np.minimum(x[:, None] + step, len(data) - 1)]
                == data[np.minimum(y[:, None] + step, len(data) - 1)])
        run = np.where(same.all(1), 64, same.argmin(1))
        size[open_] = np.minimum(size[open_] + run, room[open_])
        open_ = open_[(run == 64) & (size[open_] < room[open_])]
    return size


def run_end_samples(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places at the run ends of the transform, and where their match with a neighbour ends.

    ``begins`` holds the first place of each text, ``ends`` each place's text
    end.  Matches of under ``least`` bytes are left out.
    """
    order = suffix_order(data, ends)
    # The transform: the byte before each suffix; a text's first suffix has none and ends a run.
    previous = data[np.maximum(order - 1, 0)].astype(np.int32)
    starts = np.isin(order, begins)
    previous[starts] = -1 - np.arange(starts.sum())
    bounds = np.flatnonzero(previous[1:] != previous[:-1])
    left, right = order[bounds], order[bounds + 1]
    near = ((ends[left] - left >= least) & (ends[right] - right >= least)
            & (data[left] == data[right]))
    left, right = left[near], right[near]
    match = _common(data, ends, left, right)
    long_ = match >= least
    left, right, match = left[long_], right[long_], match[long_]
    return np.concatenate([left, right]), np.concatenate([left + match, right + match])


def matching_statistics(size: int, places: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """For every place, how many bytes from there on match another place, from the samples at run ends."""
    furthest = np.zeros(size, np.int32)
    np.maximum.at(furthest, places, reach.astype(np.int32))
    return np.maximum(np.maximum.accumulate(furthest) - np.arange(size, dtype=np.int32), 0)


def repeated_in_block(texts: list[bytes], counts: list[int], length: int) -> list[list[tuple[int, int]]]:
    """Per text, the stretches covered by strings of ``length`` bytes that also start elsewhere.

    ``counts`` says how often each text occurs in the corpus.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    places, reach = run_end_samples(data, begins, np.repeat((begins + sizes).astype(np.int32), sizes), length)
    copied = np.array(counts) > 1
    match = matching_statistics(len(data), np.concatenate([places, begins[copied]]),
                                np.concatenate([reach, (begins + sizes)[copied]]))
    start = np.flatnonzero(match >= length)
    end, owner = start + match[start], np.searchsorted(begins, start, "right") - 1
    apart = np.concatenate([[True], (start[1:] > end[:-1]) | (owner[1:] != owner[:-1])])[:len(start)]
    first = np.flatnonzero(apart)
    last = np.append(first[1:], len(start))[:len(first)] - 1
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for text, a, b in zip(owner[first].tolist(), start[first].tolist(), end[last].tolist()):
        spans[text].append((a - int(begins[text]), b - int(begins[text])))
    return spans


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join overlapping and touching spans."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _merged(found: DataFrame) -> DataFrame:
    """``(doc, spans)`` with overlapping and touching spans joined."""
    def run(batches):
        for batch in batches:
            spans = [[{"start": a, "end": b} for a, b in merge_spans([(s["start"], s["end"]) for s in row])]
                     for row in batch.column("spans").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["doc", "spans"])

    return found.select("doc", "spans").mapInArrow(run, f"doc {found.schema['doc'].dataType.simpleString()}, spans {_SPANS}")


def _index_blocks(texts: DataFrame, length: int) -> DataFrame:
    """Matches within each key, from index blocks that hold whole keys."""
    def run(batches):
        block: list[tuple] = []
        size = 0

        def found():
            spans = repeated_in_block([r[3] for r in block], [r[2] for r in block], length)
            rows = [{"key": r[0], "digest": r[1], "spans": [{"start": a, "end": b} for a, b in s]}
                    for r, s in zip(block, spans) if s]
            return pa.RecordBatch.from_pylist(rows, pa.schema([
                ("key", pa.int64()), ("digest", pa.int64()),
                ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "digest", "n", "text"))):
                if size > BLOCK_BYTES and row[0] != block[-1][0]:
                    yield found()
                    block, size = [], 0
                block.append(row)
                size += len(row[3])
        if block:
            yield found()

    return (texts.select("key", "digest", "n", "text").repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, f"key long, digest long, spans {_SPANS}"))


def _cut_segments(texts: DataFrame, distinct: DataFrame, keys: DataFrame, length: int, read: Callable) -> DataFrame:
    """``(key, digest, n, heavy, text)``: the bytes of each distinct segment under ``keys``, null if it is ``alone``."""
    # Written first, so that the shuffles of all segments are gone when the texts are shuffled.
    samples = (written(distinct.join(keys, "key"), "shared-segments").groupBy("at.doc")
               .agg(F.collect_list(F.struct("key", "digest", "n", "heavy", "alone", "at.start", "at.windows")).alias("cuts")))

    def cut(batches):
        for batch in batches:
            rows = []
            for text, cuts in zip(batch.column("text").to_pylist(), batch.column("cuts").to_pylist()):
                raw = read(text)
                rows += [(c["key"], c["digest"], c["n"], c["heavy"],
                          None if c["alone"] else raw[c["start"]:c["start"] + c["windows"] + length - 1]) for c in cuts]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64()] * 3 + [pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["key", "digest", "n", "heavy", "text"])

    return (texts.join(samples, "doc").select("text", "cuts")
            .mapInArrow(cut, "key long, digest long, n long, heavy boolean, text binary")
            .dropDuplicates(["key", "digest"]))


def _spans(texts: DataFrame, length: int, gram: int, read: Callable, places: Sequence[int | None] = PLACES) -> DataFrame:
    """``(doc, spans)`` of repeated strings in ``texts``, which has ``doc``, ``n`` (its copies) and ``text``."""
    segments = written(_segments(texts, length, gram, places[0], read), "segments")
    if places[0] == 1:
        # All windows of a key are equal, so its segments are repeated as they are.  A chain of copies has over one window.
        twice = (segments.groupBy("key", "digest").agg(F.sum(F.col("n") * F.col("windows")).alias("total"))
                 .where("total > 1").select("key", "digest"))
        whole = F.struct(F.col("start").cast("int").alias("start"),
                         (F.col("start") + F.col("windows") + (length - 1)).cast("int").alias("end"))
        return (segments.join(twice, ["key", "digest"], "left_semi").groupBy("doc")
                .agg(F.collect_set(whole).alias("spans")))
    distinct = segments.groupBy("key", "digest").agg(
        F.sum("n").alias("n"), F.min(F.struct("doc", "start", "windows")).alias("at"), F.bool_or("again").alias("again"))
    # Copies of one segment that shares its key with no other are repeated as they are.
    keys = (distinct.groupBy("key").agg(
        F.sum("n").alias("total"), F.sum(F.col("at.windows") + (length - 1)).alias("bytes"), F.bool_or("again").alias("again"),
        ((F.count("*") == 1) & ~F.bool_or("again")).alias("alone"))
        .where("total > 1 or again").select("key", "alone", (~F.col("alone") & (F.col("bytes") > BLOCK_BYTES)).alias("heavy")))
    pieces = written(_cut_segments(texts, distinct, keys, length, read), "segment-texts")
    matches = _index_blocks(pieces.where("not heavy and text is not null"), length).union(
        pieces.where("text is null").select("key", "digest", F.lit(None).cast(_SPANS)))
    heavy = pieces.where("heavy")
    if not heavy.isEmpty():
        # Merged here, as each document with the segment gets a copy of its spans.
        parts = _merged(_spans(heavy.select(F.struct("key", "digest").alias("doc"), "n", "text"),
                               length, gram, bytes, places[1:]))
        matches = matches.union(parts.select("doc.key", "doc.digest", "spans"))
    whole = F.array(F.struct(F.lit(0).alias("start"), (F.col("windows") + (length - 1)).cast("int").alias("end")))
    shifted = F.transform(F.coalesce("spans", whole), lambda s: F.struct(
        (s["start"] + F.col("start")).cast("int").alias("start"), (s["end"] + F.col("start")).cast("int").alias("end")))
    return (segments.join(written(matches, "matches"), ["key", "digest"])
            .groupBy("doc").agg(F.flatten(F.collect_set(shifted)).alias("spans")))


def repeated_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id", least_word: int = 1) -> DataFrame:
    """``(doc, spans)`` for documents with repeated strings; spans may overlap.

    ``doc`` is the digest of a row's id and text.  Spans count the bytes of the
    text as :func:`widened` by ``least_word``.
    """
    texts = docs.select(_document(id_col).alias("doc"), F.lit(1).cast("long").alias("n"), "text")
    return _spans(texts, length, GRAM if least_word <= 1 else WIDE_GRAM, lambda text: widened(text, least_word)[0])


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", least_word: int = 1) -> DataFrame:
    """Add ``removed``, the spans of repeated bytes, and ``remains``, the other bytes.

    A byte is removed if a string of ``length`` UTF-8 bytes that covers it also
    starts anywhere else in the texts; matches never cross texts.  ``removed``
    has merged, sorted ``(start, end)`` spans.  Null texts count as empty,
    every row of repeated rows is a copy of the others, and all columns stay.

    A word of fewer than ``least_word`` bytes counts as that many, so that a
    passage of many short words is as long as one of fewer long words.
    """
    found = repeated_spans(docs, length, id_col, least_word)
    columns = [c for c in docs.columns if c not in ("removed", "remains")]
    joined = (docs.select(*columns, _document(id_col).alias("_doc"))
              .join(found.select(F.col("doc").alias("_doc"), F.col("spans").alias("_spans")), "_doc", "left"))

    def keep(batches):
        for batch in batches:
            removed, remains = [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist()):
                raw = (text or "").encode()
                merged = merge_spans([(s["start"], s["end"]) for s in spans or []])
                if merged and least_word > 1:
                    _, places = widened(text, least_word)
                    merged = merge_spans([(int(places[a]), int(places[b])) for a, b in merged])
                edges = [0, *(x for s in merged for x in s), len(raw)]
                removed.append([{"start": a, "end": b} for a, b in merged])
                remains.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(removed, kind), pa.array(remains, pa.binary())],
                [*columns, "removed", "remains"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in columns)
    return joined.select(*columns, "_spans").mapInArrow(keep, f"{fields}, removed {_SPANS}, remains binary")
