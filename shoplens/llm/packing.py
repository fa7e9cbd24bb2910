"""Pack token streams into training sequences by order-preserving cuts.

Documents keep their order.  A dynamic program picks the cuts between
sequences among document ends and sentence ends, minimising padding plus a
penalty for each document that a cut splits.  As the cost of a sequence
separates into a part for either end, the best earlier cut is a sliding
minimum, which a monotone queue finds in constant time per candidate.
"""

from __future__ import annotations

from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tokens import bounded_slices, encode_column, load_tokenizer

SENTENCE_PENALTY = 8
FORCED_PENALTY = 512
_PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
           "sequence_id long, offset long")


def choose_cuts(ends: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Cut positions, the last one included, of least padding plus penalties.

    ``ends`` are ascending candidate positions, no two further apart than
    ``window``, starting after position 0; ``penalties`` is the cost of a cut
    at each.  The last sequence is padded like any other.
    """
    # best[j] = window - ends[j] + penalty[j] + min(best[i] + ends[i]) over i in reach.
    position, cost = [0, *ends.tolist()], [0, *penalties.tolist()]
    origin = [0] * len(position)
    queue: deque[tuple[int, int]] = deque([(0, 0)])
    for j in range(1, len(position)):
        here = position[j]
        while here - position[queue[0][1]] > window:
            queue.popleft()
        least, origin[j] = queue[0]
        value = least + window + cost[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(position) - 1
    while j:
        cuts.append(position[j])
        j = origin[j]
    return cuts[::-1]


def cut_candidates(ids: np.ndarray, sizes: np.ndarray, stops: np.ndarray,
                   window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a sequence may end, and the penalty of each.

    ``stops`` flags the ids that end a sentence.  Stretches without any
    boundary for a whole window also get forced candidates.
    """
    doc_ends = np.cumsum(sizes)
    penalty = np.full(len(ids) + 1, -1, np.int64)
    penalty[1:][stops[ids]] = SENTENCE_PENALTY
    penalty[doc_ends] = 0
    known = np.concatenate([[0], np.flatnonzero(penalty[1:] >= 0) + 1])
    gaps = np.flatnonzero(np.diff(known) > window)
    for i in gaps.tolist():
        penalty[known[i] + window:known[i + 1]:window] = FORCED_PENALTY
    ends = np.flatnonzero(penalty[1:] >= 0) + 1
    return ends, penalty[ends]


@lru_cache(maxsize=4)
def sentence_stops(vocabulary: str, end_id: int) -> np.ndarray:
    """Flags for the ids, other than ``end_id``, whose text ends a sentence or a line."""
    tokenizer, _ = load_tokenizer(vocabulary)
    size = max(tokenizer.get_vocab_size(), end_id + 1)
    texts = tokenizer.decode_batch([[i] for i in range(size)], skip_special_tokens=False)
    stops = np.array([t.rstrip(" ").endswith((".", "!", "?", "\n", "。")) for t in texts])
    stops[end_id] = False
    return stops


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, window: int = 2048,
                   shards: int = 8, span: int = 8 << 20) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Documents are encoded, closed with ``end_id`` and packed in ascending
    ``doc_id`` order, shard by shard; cuts are planned over ``span`` ids at a
    time and an unfinished last sequence moves on to the next span.  A null
    or empty text is a piece holding ``end_id`` alone.  Rows that repeat a
    ``doc_id`` are packed as documents of their own.  ``ids`` is binary, one
    little-endian unsigned 32-bit integer per token.
    """
    def pack(batches):
        packer = _Packer(sentence_stops(vocabulary, end_id), window, TaskContext.get().partitionId() << 32)
        for batch in bounded_slices(batches, "text", span * 4):
            ids, sizes = encode_column(batch.column("text"), vocabulary)
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            yield packer.add(batch.column("doc_id").to_pylist(), ids, sizes + 1)
        yield packer.finish()

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(pack, _PIECES))


class _Packer:
    """Cuts a stream of documents, keeping the ids of an unfinished sequence."""

    def __init__(self, stops: np.ndarray, window: int, first_sequence: int):
        self.stops, self.window, self.sequence = stops, window, first_sequence
        self.ids = np.array([], np.uint32)
        # Per waiting piece: document, ids of it already placed, waiting ids, all its ids.
        self.docs: list[tuple] = []

    def add(self, doc_ids: list, ids: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
        self.ids = np.concatenate([self.ids, ids])
        self.docs += [(d, 0, n, n) for d, n in zip(doc_ids, sizes.tolist())]
        return self._place(last=False)

    def finish(self) -> pa.RecordBatch:
        return self._place(last=True)

    def _place(self, last: bool) -> pa.RecordBatch:
        rows: list[tuple] = []
        cuts: list[int] = []
        if len(self.ids):
            sizes = np.array([d[2] for d in self.docs], np.int64)
            cuts = choose_cuts(*cut_candidates(self.ids, sizes, self.stops, self.window), self.window)
            cuts = cuts if last else cuts[:-1]
        data = self.ids.astype("<u4").tobytes()
        doc, begin = 0, 0
        for cut in cuts:
            offset = 0
            while begin < cut:
                doc_id, done, waiting, total = self.docs[doc]
                length = min(waiting, cut - begin)
                rows.append((doc_id, done, length, data[4 * begin:4 * (begin + length)], total,
                             self.sequence, offset))
                begin, offset = begin + length, offset + length
                if length == waiting:
                    doc += 1
                else:
                    self.docs[doc] = (doc_id, done + length, waiting - length, total)
            self.sequence += 1
        self.ids, self.docs = self.ids[begin:], self.docs[doc:]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            [c.split()[0] for c in _PIECES.split(", ")])
