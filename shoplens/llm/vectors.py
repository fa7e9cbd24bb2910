"""Near-duplicate embeddings by NN-descent.

A neighbour graph starts from blocks of vectors that lie on the same side of
random planes, and improves by comparing neighbours of neighbours.  Lists in
which every neighbour is a near-duplicate double in length.  Rounds with new
planes follow until one adds next to no groups, and an audit that compares a
fixed number of vectors with all others finds nothing missing.  Links are then
counted exactly inside each component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import written
from shoplens.operators.graph import connected_components

BLOCK, TREES, NEIGHBOURS, AUDITED = 512, 10, 8, 200
_PAIR = "a long, b long, likeness double"


def _units(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _tables(batches):
    for batch in batches:
        if batch.num_rows:
            yield batch


def _plane_codes(nodes: DataFrame, seed: int) -> DataFrame:
    """``(place, code, node, x, k)`` for each tree: the sides of 31 random planes as one number."""
    def run(batches):
        for batch in _tables(batches):
            x = _units(batch.column("x"))
            for tree in range(TREES):
                planes = np.random.default_rng([seed, tree]).normal(size=(x.shape[1], 31))
                code = ((x @ planes > 0) * (1 << np.arange(30, -1, -1))).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(batch.column("label").to_numpy().astype(np.int64) * TREES + tree), pa.array(code),
                     batch.column("node"), batch.column("x"), batch.column("k")], ["place", "code", "node", "x", "k"])

    return (nodes.select("label", "node", "x", "k")
            .mapInArrow(run, "place long, code long, node long, x array<float>, k int"))


def _compare_blocks(rows: DataFrame) -> DataFrame:
    """The ``k`` nearest others of every row among at most ``BLOCK`` rows in line with one ``place``."""
    def run(batches):
        for batch in _tables(batches):
            place, x = batch.column("place").to_numpy(), _units(batch.column("x"))
            node, k = batch.column("node").to_numpy(), batch.column("k").to_numpy()
            cuts = np.flatnonzero(np.diff(place)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(place)]):
                for low in range(start, end, BLOCK):
                    here = slice(low, min(low + BLOCK, end))
                    ids = node[here]
                    if len(ids) < 2:
                        continue
                    near = x[here] @ x[here].T
                    near[ids[:, None] == ids] = -2
                    most = min(int(k[here].max()), len(ids) - 1)
                    best = np.argpartition(-near, most - 1, axis=1)[:, :most]
                    a, likeness = np.repeat(np.arange(len(ids)), most), np.take_along_axis(near, best, 1).ravel()
                    real = likeness > -2
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[a][real]), pa.array(ids[best.ravel()][real]), pa.array(likeness[real])],
                        ["a", "b", "likeness"])

    return rows.select("place", "node", "x", "k").mapInArrow(run, _PAIR)


def _nearest(pairs: DataFrame, nodes: DataFrame, percent: float) -> DataFrame:
    """``(a, near, k)``: each node's best neighbours; a list full of links doubles its ``k``."""
    lists = pairs.groupBy("a").agg(F.sort_array(F.collect_set(F.struct("likeness", "b")), asc=False).alias("near"))
    full = F.coalesce(F.get("near", F.col("k") - 1)["likeness"] >= percent, F.lit(False))
    return (lists.join(nodes.select(F.col("node").alias("a"), "k"), "a")
            .select("a", F.slice("near", F.lit(1), F.col("k")).alias("near"),
                    F.when(full, 2 * F.col("k")).otherwise(F.col("k")).alias("k")))


def _audit(nodes: DataFrame, parts: DataFrame, least: float, step: int) -> float:
    """Mean share of their true links that ``AUDITED`` vectors have inside their component.

    Only vectors with links count, each as one, so that a large group doesn't
    hide the small ones.  Every ``step`` draws new vectors.
    """
    known = nodes.join(parts, "node", "left").select("node", "label", "x", F.coalesce("component", "node").alias("part"))
    sample = known.orderBy(F.xxhash64("node", F.lit(step))).limit(AUDITED).collect()
    if not sample:
        return 1.0
    queries = _units(pa.array([r.x for r in sample], pa.list_(pa.float32())))
    labels, part, ids = (np.array([r[c] for r in sample], np.int64) for c in ("label", "part", "node"))

    def run(batches):
        for batch in _tables(batches):
            same = ((_units(batch.column("x")) @ queries.T >= least)
                    & (batch.column("label").to_numpy()[:, None] == labels)
                    & (batch.column("node").to_numpy()[:, None] != ids))
            joined = same & (batch.column("part").to_numpy()[:, None] == part)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(ids))), pa.array(same.sum(0)), pa.array(joined.sum(0))],
                                             ["query", "links", "found"])

    per_query = (known.mapInArrow(run, "query long, links long, found long").groupBy("query")
                 .agg(F.sum("links").alias("links"), F.sum("found").alias("found")))
    share = per_query.where("links > 0").agg(F.avg(F.col("found") / F.col("links"))).first()[0]
    return 1.0 if share is None else share


def _count_links(nodes: DataFrame, parts: DataFrame, least: float) -> DataFrame:
    """``(node, links)``: vectors at ``least`` likeness, by comparing chunks of each component."""
    placed = nodes.join(parts, "node")
    sizes = placed.groupBy("component").agg(F.ceil(F.count("*") / (4 * BLOCK)).cast("int").alias("chunks"))
    own = F.struct(F.lit(False).alias("query"), F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int").alias("chunk"))
    every = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                        lambda c: F.struct(F.lit(True).alias("query"), c.alias("chunk")))
    dealt = (placed.join(sizes, "component")
             .select("component", "node", "x", "n", F.explode(F.concat(F.array(own), every)).alias("at"))
             .select("component", "at.chunk", "at.query", "node", "x", "n")
             .repartition("component", "chunk").sortWithinPartitions("component", "chunk", "query"))

    def run(batches):
        chunk, held = None, []
        for batch in _tables(batches):
            x = _units(batch.column("x"))
            node, n = batch.column("node").to_numpy(), batch.column("n").to_numpy()
            group, number = batch.column("component").to_numpy(), batch.column("chunk").to_numpy()
            query = batch.column("query").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(group) != 0) | (np.diff(number) != 0) | (np.diff(query.astype(int)) != 0)) + 1
            for s, e in zip([0, *cuts.tolist()], [*cuts.tolist(), len(node)]):
                if (group[s], number[s]) != chunk:
                    chunk, held = (group[s], number[s]), []
                if not query[s]:
                    held.append((x[s:e], node[s:e], n[s:e]))
                elif held:
                    others, ids, times = (np.concatenate(c) for c in zip(*held))
                    linked = (x[s:e] @ others.T >= least) & (node[s:e, None] != ids)
                    yield pa.RecordBatch.from_arrays([pa.array(node[s:e]), pa.array(linked @ times)], ["node", "links"])

    return dealt.mapInArrow(run, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def near_vectors(table: DataFrame, least: float = 0.93, recall: float = 0.99, id_col: str = "vec_id") -> DataFrame:
    """``(id, n_links, component_id, kept)`` per row of ``table`` (id, embedding, label).

    Vectors of one label are linked if their cosine is at least ``least``;
    ``component_id`` is the smallest id reachable.  Vectors that are null, zero
    or empty, or hold null or non-finite parts, and those without a label
    stand alone, and vectors of different lengths are never linked.  Equal
    vectors are one node of the graph and count with their number.  Rounds go
    on until the audit reaches ``recall`` and the last one added less than half
    of the rest to the linked vectors and to the groups: as each round finds
    most of what is there, whatever its place, little is then missing.
    """
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda v: v != 0), F.lit(False))
    # Adding zero turns -0.0 into 0.0, so that equal vectors have equal digests.
    x = F.transform("embedding", lambda v: (v + F.lit(0.0)).cast("float"))
    rows = table.select(id_col, F.when(usable, F.xxhash64("label", x)).alias("node"), "label", x.alias("x"))
    # Shorter vectors are filled up with zeros, which changes no cosine.
    width = table.agg(F.max(F.size("embedding"))).scalar()
    nodes = written(rows.where("node is not null").groupBy("node").agg(
        F.xxhash64(F.first("label"), F.size(F.first("x"))).alias("label"), F.first("x").alias("x"), F.count("*").alias("n"))
        .withColumn("x", F.concat("x", F.array_repeat(F.lit(0.0).cast("float"), (width - F.size("x")).cast("int"))))
        .withColumn("k", F.lit(NEIGHBOURS)), "vectors")
    pairs, step, before = None, 0, None
    while True:
        codes = _plane_codes(nodes, step)
        width = codes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        fresh = _compare_blocks(codes.repartitionByRange(int(width), "place", "code").sortWithinPartitions("place", "code"))
        graph = written(_nearest(fresh if pairs is None else fresh.union(pairs), nodes, least), "neighbours")
        for _ in range(2):
            pairs = graph.select("a", F.inline("near")).select("a", "b", "likeness")
            sides = pairs.select(F.col("a").alias("place"), F.col("b").alias("node")).union(
                pairs.select(F.col("b").alias("place"), F.col("a").alias("node"))).union(
                graph.select(F.col("a").alias("place"), F.col("a").alias("node"))).distinct()
            wider = nodes.drop("k").join(graph.select(F.col("a").alias("node"), "k"), "node")
            around = _compare_blocks(sides.join(wider.select("node", "x", "k"), "node")
                                     .repartition("place").sortWithinPartitions("place"))
            graph = written(_nearest(around.union(pairs), wider, least), "neighbours")
        pairs = graph.select("a", F.inline("near")).select("a", "b", "likeness")
        parts = written(connected_components(pairs.where(F.col("likeness") >= least)), "vector-groups")
        step += 1
        now = parts.agg(F.count("*"), F.count_distinct("component")).first()
        settled = before is not None and all(new - old <= (1 - recall) / 2 * new for old, new in zip(before, now))
        if settled and _audit(nodes, parts, least, step) >= recall:
            break
        before = now
    links = _count_links(nodes, parts, least)
    marked = (rows.select(id_col, "node").join(nodes.select("node", "n"), "node", "left")
              .join(parts, "node", "left").join(links, "node", "left")
              .withColumn("_part", F.coalesce("component", "node")))
    first = marked.where("_part is not null").groupBy("_part").agg(F.min(id_col).alias("_least"))
    return (marked.join(first, "_part", "left")
            .select(id_col, (F.coalesce("links", F.lit(0)) + F.coalesce("n", F.lit(1)) - 1).alias("n_links"),
                    F.coalesce("_least", id_col).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
