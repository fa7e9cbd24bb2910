"""A quality classifier: logistic regression over hashed word n-grams.

Words, marks between them and pairs of neighbours fall into a fixed number of
slots.  The weights are learned by following the regularised leader, one text
after the other, which leaves most of them at exactly zero.  A score is the
sparse product of a text's slots with the weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.near import mix
from shoplens.llm.tokens import bounded_slices

#: Slots for n-grams; the first one is always set.
SLOTS = 1 << 18
#: Labelled texts that the model is fitted on, at most, and how often it sees each.
SAMPLE, EPOCHS = 10_000, 2
#: Learning rate, its smoothing, and the penalties on absolute and squared weights.
RATE, SMOOTHING, SPARSITY, SHRINKAGE = 2.0, 1.0, 0.02, 0.01
#: How far apart two equal words are noticed.
GAP = 4

#: Kinds of UTF-8 bytes: white space, letters and digits with all beyond ASCII, and marks.
_KIND = np.array([0 if b in b" \t\n\v\f\r" else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
_MARKS = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64))


def ngram_slots(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slots set by every text's n-grams, how often, and where each text's slots end.

    N-grams are words, pairs of neighbours, and for words that stand up to
    ``GAP`` words behind the same word the fact alone, whatever the word.  A
    word is a run of letters and digits or a run of marks.
    """
    raw = [(t or "").encode() for t in texts]
    data = np.frombuffer(b"".join(r + b" " for r in raw), np.uint8)
    kind = _KIND[data]
    starts = np.flatnonzero((kind > 0) & (kind != np.append(np.uint8(0), kind[:-1]))).astype(np.int32)
    if not len(starts):
        return np.array([], np.int64), np.array([], np.int64), np.zeros(len(raw), np.int64)
    letters = np.flatnonzero(kind).astype(np.int32)
    first = np.searchsorted(letters, starts)
    sizes = np.diff(np.append(first, len(letters)))
    place = np.arange(len(letters), dtype=np.int32) - np.repeat(first.astype(np.int32), sizes)
    words = mix(np.add.reduceat(_MARKS[data[letters]] * _POWERS[np.minimum(place, 255)], first))
    text = np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), starts, "right")
    paired = text[1:] == text[:-1]
    grams = [words, mix(words[:-1] * np.uint64(3) + words[1:])[paired]]
    owners = [text, text[1:][paired]]
    for gap in range(1, GAP + 1):
        again = np.flatnonzero((words[gap:] == words[:-gap]) & (text[gap:] == text[:-gap]))
        grams.append(np.full(len(again), gap, np.uint64))
        owners.append(text[again])
    places = (np.concatenate(grams) % np.uint64(SLOTS)).astype(np.int64)
    slots, counts = np.unique(np.concatenate(owners) * SLOTS + places, return_counts=True)
    return slots % SLOTS, counts, np.searchsorted(slots, np.arange(1, len(raw) + 1) * SLOTS)


class Leader:
    """Weights that follow the regularised leader, one text after the other.

    The last weight is the constant term.  A text's slots share a length of
    one, so long texts weigh no more than short ones.
    """

    def __init__(self):
        self.pull, self.seen = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        size = np.maximum(np.abs(self.pull[at]) - SPARSITY, 0)
        return -np.sign(self.pull[at]) * size / ((SMOOTHING + np.sqrt(self.seen[at])) / RATE + SHRINKAGE)

    def learn(self, slots: np.ndarray, counts: np.ndarray, good: int) -> None:
        at = np.append(slots, SLOTS)
        x = np.append(np.sqrt(counts / max(counts.sum(), 1)), 1)
        now = self.weights(at)
        slope = (1 / (1 + np.exp(-now @ x)) - good) * x
        seen = self.seen[at] + slope ** 2
        self.pull[at] += slope - (np.sqrt(seen) - np.sqrt(self.seen[at])) / RATE * now
        self.seen[at] = seen


def score(slots: np.ndarray, counts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The chance that each text is good."""
    starts = np.concatenate([[0], ends[:-1]])[:len(ends)]

    def per_text(values):
        total = np.concatenate([[0], np.cumsum(values)])
        return total[ends] - total[starts]

    return 1 / (1 + np.exp(-weights[SLOTS] - per_text(weights[slots] * np.sqrt(counts))
                           / np.sqrt(np.maximum(per_text(counts), 1))))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> np.ndarray:
    """Learn the weights from ``labels`` with ``good`` 1 or 0 per id.

    One task reads at most ``SAMPLE`` labelled texts, those whose ids have the
    least hashes, in ``EPOCHS`` passes, and holds one batch of them at a time.
    """
    order = F.xxhash64(F.col(id_col).cast("string"))
    sample = labels.select(id_col, "good").dropna().orderBy(order, id_col, "good").limit(SAMPLE)
    texts = (docs.select(id_col, "text").join(F.broadcast(sample), id_col)
             .select("text", "good", order.alias("place"), F.explode(F.sequence(F.lit(1), F.lit(EPOCHS))).alias("epoch"))
             .repartition(1).sortWithinPartitions("epoch", "place", "text", "good"))

    def run(batches):
        model = Leader()
        for batch in bounded_slices(batches, "text", 1 << 20):
            slots, counts, ends = ngram_slots(batch.column("text").to_pylist())
            start = 0
            for end, good in zip(ends.tolist(), batch.column("good").to_pylist()):
                model.learn(slots[start:end], counts[start:end], good)
                start = end
        yield pa.RecordBatch.from_arrays([pa.array([model.weights().tobytes()], pa.binary())], ["weights"])

    model = texts.mapInArrow(run, "weights binary").first()
    return np.frombuffer(model[0]) if model else np.zeros(SLOTS + 1)


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a text is good, to every row.

    ``labels`` has ``good`` (1 or 0) for some ids; rows with a null in either
    do not count, and without any all texts score one half.  Null and empty
    texts get the score of a text without words.  An earlier column ``score``
    is replaced, and all others stay.
    """
    weights = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, id_col))
    columns = [c for c in docs.columns if c != "score"]

    def run(batches):
        for batch in bounded_slices(batches, "text", 1 << 20):
            scores = score(*ngram_slots(batch.column("text").to_pylist()), weights.value)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(scores)],
                                             [*columns, "score"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in columns)
    return docs.select(*columns).mapInArrow(run, f"{fields}score double")
