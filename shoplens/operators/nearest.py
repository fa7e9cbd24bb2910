"""Exact nearest neighbours on a sphere.

Points are placed in space, so poles and the date line need no special care.
Planes through the medians of a sample cut space into regions of some ten
thousand points, and one task searches each region.  The neighbours found there
bound how far better ones can be, so only points near a border ask the regions
beyond it too.  No pair of points ever becomes a row, except neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.publish import written

RADIUS = 6_371_000
#: Points in a region, and in the blocks that a search takes or leaves as a whole.
REGION, BLOCK = 32_768, 64
#: Points that place the borders; each region rests on 32 at least.
SAMPLE = 32_768


def great_circle(lat1: np.ndarray, long1: np.ndarray, lat2: np.ndarray, long2: np.ndarray) -> np.ndarray:
    """Distance in metres between points given in degrees."""
    h = (np.sin(np.radians(lat2 - lat1) / 2) ** 2
         + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * np.sin(np.radians(long2 - long1) / 2) ** 2)
    return 2 * RADIUS * np.arcsin(np.sqrt(np.minimum(h, 1)))


def in_space(lat: np.ndarray, long: np.ndarray) -> np.ndarray:
    """``x``, ``y`` and ``z`` in metres, a row each."""
    lat, long = np.radians(lat), np.radians(long)
    return RADIUS * np.stack([np.cos(lat) * np.cos(long), np.cos(lat) * np.sin(long), np.sin(lat)])


def halved(space: np.ndarray, depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Points in an order whose halves, quarters and so on lie apart, and the borders of each step."""
    count = space.shape[1]
    order, borders = np.arange(count), []
    for step in range(depth):
        part = np.arange(count) * 2 ** step // count
        order = order[np.lexsort((space[step % 3][order], part))]
        last = -(-count * (2 * np.arange(2 ** step) + 1) // 2 ** (step + 1)) - 1
        borders.append(space[step % 3][order[last]])
    return order, borders


def regions_within(borders: list[np.ndarray], space: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a point and a region that is within ``reach`` of it; exactly one region if that is 0."""
    point = np.arange(space.shape[1])
    region = np.zeros(len(point), np.int64)
    for step, border in enumerate(borders):
        ahead = border[region] - space[step % 3][point]
        below, above = ahead >= -reach[point], ahead < reach[point]
        point = np.concatenate([point[below], point[above]])
        region = np.concatenate([2 * region[below], 2 * region[above] + 1])
    return point, region


def _blocks(space: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """An order of the points, where each block starts in it, and the blocks' lower and upper corners."""
    count = space.shape[1]
    depth = max(0, int(np.ceil(np.log2(count / BLOCK))))
    order, _ = halved(space, depth)
    starts = -(-count * np.arange(2 ** depth) // 2 ** depth)
    return (order, np.append(starts, count), np.minimum.reduceat(space[:, order], starts, 1),
            np.maximum.reduceat(space[:, order], starts, 1))


def search(lat: np.ndarray, long: np.ndarray, rank: np.ndarray, ask_lat: np.ndarray, ask_long: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(asker, point, metres)`` of the ``k`` points nearest to each asker, nearest first.

    Distances are whole metres, and of equal ones the lower ``rank`` comes first.
    """
    space, asking = in_space(lat, long), in_space(ask_lat, ask_long)
    order, starts, low, high = _blocks(space)
    ask_order, ask_starts, ask_low, ask_high = _blocks(asking)
    found = []
    for i in range(len(ask_starts) - 1):
        askers = ask_order[ask_starts[i]:ask_starts[i + 1]]
        gap = np.maximum(0, np.maximum(low - ask_high[:, i:i + 1], ask_low[:, i:i + 1] - high))
        gap = np.sqrt((gap ** 2).sum(0))

        def distances(blocks):
            points = np.concatenate([order[starts[b]:starts[b + 1]] for b in blocks])
            return points, np.sqrt(sum((s[points] - a[askers, None]) ** 2 for s, a in zip(space, asking)))

        # The nearest blocks with k points bound the distance of all k neighbours.
        # Whole metres may be equal up to a metre beyond; another one is for rounding.
        by_gap = np.argsort(gap, kind="stable")
        enough = np.searchsorted(np.cumsum(np.diff(starts)[by_gap]), k) + 1
        _, metres = distances(by_gap[:enough])
        if metres.shape[1] > k:
            metres = np.partition(metres, k - 1, 1)[:, :k]
        bound = metres.max() + 2 if enough <= len(by_gap) else np.inf
        points, metres = distances(np.flatnonzero(gap <= bound))
        if len(points) > k:
            asker, point = np.nonzero(metres <= np.partition(metres, k - 1, 1)[:, k - 1:k] + 2)
        else:
            asker, point = np.nonzero(metres >= 0)
        asker, point = askers[asker], points[point]
        whole = np.floor(great_circle(ask_lat[asker], ask_long[asker], lat[point], long[point]) + 0.5).astype(np.int64)
        best = np.lexsort((rank[point], whole, asker))
        place = np.arange(len(best)) - np.searchsorted(asker[best], asker[best])
        best = best[place < k]
        found.append((asker[best], point[best], whole[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _search_regions(rows: DataFrame, borders: list[np.ndarray], k: int) -> DataFrame:
    """``(lat, long, near, beyond)`` per row that ``asks``, from the rows of its region that have an id.

    ``near`` holds the ``k`` nearest, and ``beyond`` the other regions where nearer ones may be.
    """
    def answer(table):
        held, asks = table.filter(pc.field("holds")), table.filter(pc.field("asks"))
        if not asks.num_rows or not held.num_rows:
            return
        ids = held["id"].combine_chunks()
        rank = np.empty(len(ids), np.int64)
        rank[pc.array_sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))
        lat, long, ask_lat, ask_long = (t[c].to_numpy() for t in (held, asks) for c in ("lat", "long"))
        asker, point, metres = search(lat, long, rank, ask_lat, ask_long, k)
        by_asker = np.argsort(asker, kind="stable")
        ends = np.cumsum(np.bincount(asker, minlength=asks.num_rows))
        near = pa.StructArray.from_arrays([pa.array(metres[by_asker]), ids.take(pa.array(point[by_asker]))],
                                          ["distance_m", "neighbor_id"])
        reach = np.full(asks.num_rows, np.inf)
        if len(ids) >= k:
            reach = metres[by_asker][ends - 1] + 1.0
        at, region = regions_within(borders, in_space(ask_lat, ask_long), reach)
        other = region != table["region"][0].as_py()
        at, region = at[other], region[other]
        offsets = [pa.array(np.append(0, x).astype(np.int32)) for x in (ends, np.cumsum(np.bincount(at, minlength=asks.num_rows)))]
        yield from pa.table({
            "lat": ask_lat, "long": ask_long, "near": pa.ListArray.from_arrays(offsets[0], near),
            "beyond": pa.ListArray.from_arrays(offsets[1], pa.array(region[np.argsort(at, kind="stable")]))}).to_batches(8192)

    def run(batches):
        region, held = None, []
        for batch in batches:
            numbers = batch.column("region").to_numpy()
            edges = [0, *(np.flatnonzero(numbers[1:] != numbers[:-1]) + 1).tolist(), len(numbers)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                if held and numbers[start] != region:
                    yield from answer(pa.Table.from_batches(held))
                    held = []
                region = numbers[start]
                held.append(batch.slice(start, end - start))
        if held:
            yield from answer(pa.Table.from_batches(held))

    kind = rows.schema["id"].dataType.simpleString()
    return rows.repartition("region").sortWithinPartitions("region").mapInArrow(
        run, f"lat double, long double, near array<struct<distance_m:long,neighbor_id:{kind}>>, beyond array<long>")


def _borders(homes: DataFrame) -> list[np.ndarray]:
    """Borders of regions of about ``REGION`` points, placed by a sample; each point is searched all the same."""
    count = homes.count()
    sample = homes.select("lat", "long").orderBy(F.xxhash64("id", "lat", "long")).limit(SAMPLE).toPandas().drop_duplicates()
    depth = int(np.ceil(np.log2(max(1, min(count / REGION, len(sample) / 32)))))
    return halved(in_space(sample["lat"].to_numpy(float), sample["long"].to_numpy(float)), depth)[1]


def nearest(points: DataFrame, id_col: str, k: int) -> DataFrame:
    """``(id, rank, neighbor_id, distance_m)``: each point's ``k`` nearest others.

    ``points`` has ``lat`` and ``long`` in degrees; rows where one is null, NaN
    or out of range take no part.  Distances are whole metres, and of equal
    ones the lower id comes first.
    """
    place = ["lat", "long"]
    homes = (points.where("lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180")
             .select(F.col(id_col).alias("id"), *(F.col(c).cast("double").alias(c) for c in place)))
    borders = _borders(homes)

    def locate(batches):
        for batch in batches:
            space = in_space(*(batch.column(c).to_numpy() for c in place))
            point, region = regions_within(borders, space, np.zeros(batch.num_rows))
            yield batch.append_column("region", pa.array(region[np.argsort(point)]))

    # At one place only the k + 1 lowest ids can be anyone's neighbours, and one row asks for all.
    first = Window.partitionBy(*place).orderBy("id")
    known = (homes.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1)
             .select("id", *place, (F.col("_n") == 1).alias("asks"), F.lit(True).alias("holds")))
    kind = homes.schema["id"].dataType.simpleString()
    known = written(known.mapInArrow(locate, f"id {kind}, lat double, long double, asks boolean, holds boolean, region long"),
                    "places")
    # One more than k, as a point finds itself among them.
    inside = written(_search_regions(known, borders, k + 1), "neighbours")
    visitors = inside.select(F.lit(None).cast(kind).alias("id"), *place, F.lit(True).alias("asks"),
                             F.lit(False).alias("holds"), F.explode("beyond").alias("region"))
    beyond = _search_regions(known.withColumn("asks", F.lit(False)).unionByName(visitors), borders, k + 1)
    best = (inside.union(beyond).groupBy(*place)
            .agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k + 1).alias("_near")))
    mine = F.slice(F.filter("_near", lambda x: x["neighbor_id"] != F.col("id")), 1, k)
    return (homes.join(best, place).select("id", F.posexplode(mine).alias("_at", "_x"))
            .select(F.col("id").alias(id_col), (F.col("_at") + 1).alias("rank"), "_x.neighbor_id", "_x.distance_m"))
