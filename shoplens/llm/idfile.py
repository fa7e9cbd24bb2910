"""Token ids on disk in the fewest bits that hold the vocabulary.

A file set is a Parquet table of blocks, written by Spark so that it commits
atomically on any shared store.  Each block holds whole documents: their ids
packed at a fixed width, the documents' ids and sizes, and the block's offset
in its shard.  Because the width is fixed, the id at any position is found by
arithmetic and a whole block unpacks in a few numpy operations.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tokens import bounded_slices, encode_column, id_bytes, load_tokenizer

BLOCK_IDS = 1 << 18
_BLOCKS = ("shard int, first_id long, n_ids long, bits int, doc_ids array<long>, "
           "doc_sizes array<long>, packed binary")


def id_width(vocabulary_size: int) -> int:
    """Bits needed for ids from 0 to ``vocabulary_size - 1``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids at ``bits`` bits each, lowest bit first."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return raw[:, :bits // 8].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of a packed block, reading only their bytes."""
    first = start * bits
    data = np.frombuffer(packed, np.uint8)[first // 8:-(-(first + count * bits) // 8)]
    out = np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        out[:, :bits // 8] = data.reshape(count, bits // 8)
    else:
        flat = np.unpackbits(data, bitorder="little")[first % 8:][:count * bits]
        wide = np.zeros((count, 32), np.uint8)
        wide[:, :bits] = flat.reshape(count, bits)
        out = np.packbits(wide, axis=1, bitorder="little")
    return out.view("<u4").ravel()


def _blocks(parts: Iterable[tuple], shard: int, bits: int):
    """Group (doc ids, ids, sizes) parts into blocks of about ``BLOCK_IDS`` ids."""
    first = 0
    for doc_ids, ids, sizes in parts:
        ends = np.cumsum(sizes)
        start = 0
        while start < len(sizes):
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_IDS, "right")))
            after = int(ends[stop - 1])
            yield {"shard": shard, "first_id": first, "n_ids": after - before, "bits": bits,
                   "doc_ids": doc_ids[start:stop], "doc_sizes": sizes[start:stop],
                   "packed": pack_ids(ids[before:after], bits)}
            first += after - before
            start = stop


def write_ids(docs: DataFrame, path: str, vocabulary: str, end_id: int, shards: int) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to the new folder ``path``.

    Documents lie in ascending ``doc_id`` order over all shards, null ids
    first; ``end_id`` follows each document, so a null or empty text has that
    one id.  Rows that share a ``doc_id`` are all kept, side by side.
    """
    def encode(batches):
        tokenizer, _ = load_tokenizer(vocabulary)
        bits = id_width(max(tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1))

        def parts():
            for batch in bounded_slices(batches, "text"):
                ids, sizes = encode_column(batch.column("text"), vocabulary)
                yield batch.column("doc_id").to_pylist(), np.insert(ids, np.cumsum(sizes), end_id), sizes + 1

        schema = pa.schema([("shard", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
                            ("bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                            ("doc_sizes", pa.list_(pa.int64())), ("packed", pa.binary())])
        for block in _blocks(parts(), TaskContext.get().partitionId(), bits):
            yield pa.RecordBatch.from_pylist([block], schema)

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, _BLOCKS)
     .write.option("compression", "none").parquet(path))


def read_ids(blocks: DataFrame) -> DataFrame:
    """``(doc_id, start, ids)`` per document of a written file set.

    ``start`` counts the ids of all documents before it and ``ids`` is binary
    with little-endian unsigned 32-bit integers.  One total per shard, as few
    rows as there are files, places each shard after those before it.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("_ids"))
              .select("shard", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_offset")))

    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["doc_sizes"], np.int64)
                ids = unpack_ids(row["packed"], row["bits"], 0, row["n_ids"])
                start = row["_offset"] + row["first_id"] + np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(start), id_bytes(ids, sizes)],
                    ["doc_id", "start", "ids"])

    return (blocks.join(F.broadcast(shards), "shard")
            .select("_offset", "first_id", "n_ids", "bits", "doc_ids", "doc_sizes", "packed")
            .mapInArrow(unpack, "doc_id long, start long, ids binary"))
