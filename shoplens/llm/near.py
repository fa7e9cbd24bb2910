"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingle hashes contributes both its minimum and its
maximum to the signature, so a signature costs half the hashing.  Bands of the
signature put similar documents into shared buckets.  Links are confirmed on
the full shingle sets and joined into components.

Large buckets never expand into all pairs.  Equal sets are one node from the
start; each node is then compared with the centre of a bucket, which joins most
of a family at once.  Nodes that still stand apart are looked up in an
index of the shingles of all documents around them, a chunk at a time, and
give one link for each component that they touch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import written
from shoplens.llm.tokens import bounded_slices, filled_texts, gather_runs
from shoplens.operators.graph import connected_components

PERMUTATIONS, BAND_ROWS = 75, 5
#: Bytes of text that a task turns into shingles at once; each takes about eight more meanwhile.
SLICE_BYTES = 4 << 20
#: Sets in one index chunk.
CHUNK = 2048
#: Below the threshold by over four standard errors of a signature's estimate.
SCREEN_MARGIN = 0.15
#: Size of the bit table that screens documents before their texts are shuffled.
SCREEN_BITS = 1 << 24
_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(0, 2 ** 63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RNG.integers(0, 2 ** 63, PERMUTATIONS, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles.

    Words are parted by ASCII white space and A-Z count as a-z.  A shorter
    text is one shingle as a whole; one without words has none.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(filled_texts(texts)))
    words = lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    names = words.dictionary.to_pylist()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in names), np.uint64, len(names))[codes]
    filled = np.array([w != "" for w in names], bool)[codes]
    ends = np.concatenate([[0], np.cumsum(filled)])[lists.offsets.to_numpy()]
    hashes = hashes[filled]
    rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for i in range(width):
        rolled = mix(rolled + hashes[i:i + len(rolled)] + np.uint64(i + 1))
    sets = []
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if end - start >= width:
            sets.append(np.unique(rolled[start:end - width + 1]))
        elif end > start:
            whole = np.zeros(1, np.uint64)
            for h in hashes[start:end]:
                whole = mix(whole + h)
            sets.append(whole)
        else:
            sets.append(np.array([], np.uint64))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum and maximum of the set under each permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for i in range(0, len(shingles), 4096):
        values = (shingles[i:i + 4096, None] ^ _SHIFTS) * _FACTORS
        low, high = np.minimum(low, values.min(0)), np.maximum(high, values.max(0))
    return np.stack([low, high], 1).ravel()


def _node(shingles: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2 ** 63 if len(shingles) else None


def sketch_batches(batches: Iterable[pa.RecordBatch], width: int, id_col: str) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`sketch`, for a slice of the texts at a time."""
    for batch in bounded_slices(batches, "text", SLICE_BYTES):
        sets = shingle_sets(batch.column("text"), width)
        signs = [signature(s) for s in sets]
        bands = [mix(np.bitwise_xor.reduce(mix(s.reshape(-1, BAND_ROWS) + np.arange(BAND_ROWS, dtype=np.uint64)), 1)
                     + np.arange(len(s) // BAND_ROWS, dtype=np.uint64)).view(np.int64) for s in signs]
        yield pa.RecordBatch.from_arrays([
            batch.column(id_col), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([_node(s) for s in sets], pa.int64()),
            pa.array([b if len(s) else [] for b, s in zip(bands, sets)], pa.list_(pa.int64())),
            pa.array([mix(s).astype(np.uint8).tobytes() for s in signs], pa.binary())],
            [id_col, "n_shingles", "node", "bands", "marks"])


def sketch(docs: DataFrame, width: int, id_col: str) -> DataFrame:
    """``(id, n_shingles, node, bands, marks)`` per row; equal sets share a node."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, "text").mapInArrow(
        lambda batches: sketch_batches(batches, width, id_col),
        f"{id_col} {kind}, n_shingles long, node long, bands array<long>, marks binary")


def node_sets(docs: DataFrame, width: int) -> DataFrame:
    """``(node, shingles)`` per distinct set; ``shingles`` is binary."""
    def run(batches):
        for batch in bounded_slices(batches, "text", SLICE_BYTES):
            sets = shingle_sets(batch.column("text"), width)
            yield pa.RecordBatch.from_arrays(
                [pa.array([_node(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    return docs.select("text").mapInArrow(run, "node long, shingles binary")


def _rows_with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``_id``, null included, is in the distinct ``ids``.

    A broadcast table of ``SCREEN_BITS`` bits drops most other rows first, so
    that their texts are not shuffled.  It has a fixed size: with very many ids
    it drops fewer rows, and the join that follows decides in any case.  That is
    an inner join, as Spark would move a semi join below the screen.
    """
    slot = F.pmod(F.xxhash64("_id"), F.lit(SCREEN_BITS))
    word, place = F.shiftright(slot, 6), (slot % 64).cast("int")
    flags = ids.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), place).alias("_flag"))
    table = flags.groupBy("_word").agg(F.bit_or("_flag").alias("_bits"))
    likely = (docs.withColumn("_word", word).join(F.broadcast(table), "_word")
              .where(F.getbit("_bits", place) == 1).select(*docs.columns))
    ids = ids.select(F.col("_id").alias("_wanted"))
    return likely.join(ids, likely["_id"].eqNullSafe(ids["_wanted"])).drop("_wanted")


def _screen(pairs: DataFrame, marks: DataFrame, least: float) -> DataFrame:
    """Add ``likeness``, the share of equal signature values, and drop unlikely pairs."""
    def run(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8)
                    .reshape(batch.num_rows, -1) for c in ("x", "y"))
            likeness = (x == y).mean(1) if batch.num_rows else np.array([], float)
            keep = np.flatnonzero(likeness >= least)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").take(pa.array(keep)), batch.column("b").take(pa.array(keep)),
                 pa.array(likeness[keep])], ["a", "b", "likeness"])

    sides = [marks.select(F.col("node").alias(n), F.col("marks").alias(m)) for n, m in (("a", "x"), ("b", "y"))]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "x", "y").mapInArrow(
        run, "a long, b long, likeness double")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap by at least ``percent``."""
    def run(batches):
        for batch in bounded_slices(batches, "x", SLICE_BYTES):
            keep = []
            for i, (x, y) in enumerate(zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())):
                both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= percent * (len(both) - shared):
                    keep.append(i)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    sides = [sets.select(F.col("node").alias(n), F.col("shingles").alias(s)) for n, s in (("a", "x"), ("b", "y"))]
    return pairs.select("a", "b").join(sides[0], "a").join(sides[1], "b").select("a", "b", "x", "y").mapInArrow(
        run, "a long, b long")


def _link_stragglers(members: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components that still share a bucket.

    Components around the same buckets form a neighbourhood.  Every node
    outside its largest component queries all nodes of the neighbourhood,
    which are dealt into chunks of bounded size.
    """
    placed = members.join(parts, "node")
    split = placed.groupBy("bucket").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p < q")
    open_ = written(placed.join(split, "bucket").select("node", "part", "p").distinct(), "open-buckets")
    around = connected_components(open_.select(F.col("part").alias("a"), F.col("p").alias("b")).distinct())
    nodes = (open_.select("node", "part").distinct()
             .join(around.select(F.col("node").alias("part"), F.col("component").alias("area")), "part"))
    areas = (nodes.groupBy("area", "part").count().groupBy("area")
             .agg(F.max_by("part", "count").alias("main"),
                  F.ceil(F.sum("count") / CHUNK).cast("int").alias("chunks")))
    own = F.struct(F.lit(False).alias("query"), F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int").alias("chunk"))
    every = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                        lambda c: F.struct(F.lit(True).alias("query"), c.alias("chunk")))
    places = F.when(F.col("part") == F.col("main"), F.array(own)).otherwise(F.concat(F.array(own), every))
    dealt = (nodes.join(areas, "area").join(sets, "node")
             .select("area", "node", "part", "shingles", F.explode(places).alias("at"))
             .select("area", "at.chunk", "at.query", "node", "part", "shingles")
             .repartition("area", "chunk").sortWithinPartitions("area", "chunk", "query"))

    def run(batches):
        chunk, held, index = None, [], None
        for batch in bounded_slices(batches, "shingles", SLICE_BYTES):
            links = []
            for area, number, query, node, part, raw in zip(*(c.to_pylist() for c in batch.columns)):
                if (area, number) != chunk:
                    chunk, held, index = (area, number), [], None
                shingles = np.frombuffer(raw, np.uint64)
                if not query:
                    held.append((node, part, shingles))
                    continue
                index = index or _ShingleIndex(held)
                links += [(node, other) for other in index.alike(shingles, part, percent)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


class _ShingleIndex:
    """The shingles of some sets in sorted order, each with its owner."""

    def __init__(self, held: list[tuple]):
        self.nodes = np.array([h[0] for h in held], np.int64)
        self.parts = np.array([h[1] for h in held], np.int64)
        self.sizes = np.array([len(h[2]) for h in held], np.int64)
        values = np.concatenate([h[2] for h in held])
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], np.repeat(np.arange(len(held)), self.sizes)[order]

    def alike(self, shingles: np.ndarray, part: int, percent: int) -> list[int]:
        """One similar node from each component other than ``part``."""
        low = np.searchsorted(self.values, shingles, "left")
        owners = gather_runs(self.owners, low, np.searchsorted(self.values, shingles, "right") - low)
        shared = np.bincount(owners, minlength=len(self.nodes))
        fits = np.flatnonzero((100 * shared >= percent * (self.sizes + len(shingles) - shared))
                              & (self.parts != part))
        return self.nodes[fits[np.unique(self.parts[fits], return_index=True)[1]]].tolist()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` per row of ``docs``.

    Rows are linked if their sets of ``width``-word shingles overlap by at
    least ``percent``; ``component_id`` is the smallest id reachable over links.
    Null, empty and blank texts have no shingles and stand alone, repeated
    ids and rows are judged one by one, and other columns are ignored.  A pair
    exactly at 80 percent shares no bucket, and may so be missed, about seven
    times in a million.
    """
    rows = written(sketch(docs, width, id_col), "sketches")
    nodes = written(rows.where("node is not null").dropDuplicates(["node"]), "nodes")
    places = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = written(places.join(shared, "bucket"), "buckets")
    family = written(members.select("node").distinct()
                     .join(nodes.select("node", F.col(id_col).alias("_id"), "marks"), "node"), "families")
    sets = _rows_with_ids(docs.select(F.col(id_col).alias("_id"), "text"), family.select("_id").distinct())
    sets = written(node_sets(sets, width).dropDuplicates(["node"]), "shingle-sets")

    likely = percent / 100 - SCREEN_MARGIN
    centre = members.groupBy("bucket").agg(F.min_by("node", F.xxhash64("node")).alias("b"))
    pairs = members.join(centre, "bucket").where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    closest = _screen(pairs, family, percent / 100 - SCREEN_MARGIN).groupBy("a").agg(
        F.max_by("b", "likeness").alias("b"))
    links = written(_confirm(closest, sets, percent), "links")
    parts = (family.select("node").join(connected_components(links), "node", "left")
             .select("node", F.coalesce("component", "node").alias("part")))
    joined = connected_components(links.union(written(_link_stragglers(members, parts, sets, percent), "links")))

    marked = rows.select(id_col, "n_shingles", "node").join(joined, "node", "left").withColumn(
        "_part", F.coalesce("component", "node"))
    least = marked.where("_part is not null").groupBy("_part").agg(F.min(id_col).alias("_least"))
    return (marked.join(least, "_part", "left")
            .select(id_col, "n_shingles", F.coalesce("_least", id_col).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
