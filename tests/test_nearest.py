"""Nearest neighbours against all distances."""

import math
import random

import numpy as np

from shoplens.operators import nearest as search
from shoplens.operators.nearest import RADIUS, nearest


def metres(a, b):
    (la, lo), (lb, lp) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return math.floor(2 * RADIUS * math.asin(math.sqrt(min(h, 1.0))) + 0.5)


def check(spark, points, k=3):
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id long, lat double, long double")
    got = {}
    for r in nearest(frame, "id", k).collect():
        got.setdefault(r.id, {})[r["rank"]] = (r.distance_m, r.neighbor_id)
    valid = {i: p for i, p in enumerate(points)
             if None not in p and abs(p[0]) <= 90 and abs(p[1]) <= 180}
    for i, p in valid.items():
        want = sorted((metres(p, q), j) for j, q in valid.items() if j != i)[:k]
        assert [got.get(i, {}).get(n + 1) for n in range(len(want))] == want, (i, p)
        assert len(got.get(i, {})) == len(want)
    assert set(got) <= set(valid)


def test_matches_all_distances(spark):
    rng = random.Random(4)
    town = [(40.7 + rng.gauss(0, 0.01), -74 + rng.gauss(0, 0.01)) for _ in range(250)]
    block = [(40.7 + rng.randint(0, 9) / 1e5, -74.0) for _ in range(60)]
    poles = [(90 - rng.random() / 100, rng.uniform(-180, 180)) for _ in range(12)] + [(90.0, 5.0), (90.0, -170.0), (-90.0, 0.0)]
    line = [(rng.uniform(-1, 1), s * (180 - rng.random() / 100)) for s in (-1, 1) for _ in range(8)] + [(0.0, 180.0), (0.0, -180.0)]
    lone = [(-35.0, 140.0), (-48.9, -123.4), (10.0, 20.0)]
    odd = [(None, 1.0), (1.0, None), (91.0, 0.0), (0.0, 181.0), (float("nan"), 0.0), (float("inf"), 0.0)]
    points = town + block + poles + line + lone
    rng.shuffle(points)
    check(spark, points + odd)


def test_many_at_one_place_and_too_few(spark):
    check(spark, [(1.0, 1.0)] * 300 + [(1.0, 1.001)] * 2)
    check(spark, [(1.0, 1.0), (-1.0, -179.0), (80.0, 3.0)])
    check(spark, [(1.0, 1.0)])
    check(spark, [(None, 1.0)])


def test_neighbours_beyond_the_borders_of_regions(spark, monkeypatch):
    """Many small regions: most points have neighbours in others, and some regions have too few points."""
    monkeypatch.setattr(search, "REGION", 8)
    rng = random.Random(5)
    town = [(40.7 + rng.gauss(0, 0.01), -74 + rng.gauss(0, 0.01)) for _ in range(900)]
    check(spark, town + [(40.7, -74.0)] * 40 + [(90.0, 1.0), (-40.0, 106.0), (0.0, 180.0), (0.0, -180.0)])


def test_only_points_near_a_border_ask_other_regions():
    rng = np.random.default_rng(6)
    space = rng.random((3, 40_000))
    _, borders = search.halved(space[:, :2000], 3)
    own, _ = search.regions_within(borders, space, np.zeros(40_000))
    assert np.array_equal(np.sort(own), np.arange(40_000))
    asked, _ = search.regions_within(borders, space, np.full(40_000, 0.01))
    assert len(asked) < 1.1 * 40_000
