"""Url parts, rule order and learned templates on small made-up sites."""

import random
from collections import defaultdict
from math import sqrt

from shoplens.llm import urls

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block")]
CASES = [
    ("http://A.Example.ORG/es/5?x=1", "a.example.org", "/es/5", "example.org/es/", "block"),
    ("http://example.org/en/12#top", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/22", "example.org", "/en/22", "org/", "allow"),
    ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
    ("https://x.com/de/1", "x.com", "/de/1", "com/de/", "block"),
    ("https://xcom/de/1", "xcom", "/de/1", None, "allow"),
    ("http://example.org?u=http://b.com/de/", "example.org", "", None, "allow"),
    ("no scheme", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
]


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(CASES)],
                                  "page_id long, url string, template string")
    labels = spark.createDataFrame([], "page_id long, good int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in urls.judge_urls(pages, labels, RULES).collect()}
    assert got == {i: c[1:] for i, c in enumerate(CASES)}
    assert urls.judge_urls(pages.limit(0), labels, RULES).count() == 0


def test_bad_branch_is_rejected(spark):
    rows = [(i, f"http://shop.net/{kind}/{i}.html") for i in range(300) for kind in [("news", "spam")[i % 2]]]
    pages = spark.createDataFrame(rows + rows[:3], "page_id long, url string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(0, 300, 3)] + [(0, 1), (None, 0)],
                                   "page_id long, good int")
    got = urls.judge_urls(pages, labels, []).collect()
    assert len(got) == 303
    assert {(r.template, r.verdict) for r in got} == {("news/*", "allow"), ("spam/*", "block")}


def test_like_branches_merge(spark):
    rows = [("h", f"/{'ab'[i % 2]}/{i}", int(i // 2 % 10 > 2)) for i in range(200)]
    frame = urls.add_templates(spark.createDataFrame(rows, "host string, path string, good int"))
    purity = {r.purity for r in urls.template_verdicts(frame).collect()}
    assert len(purity) == 1


def test_small_section_of_a_large_host_is_rejected(spark):
    rows = [(i, f"http://big.net/{'spam' if i % 100 == 0 else 'news'}/{i}.html") for i in range(4000)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i % 100 > 0)) for i in range(0, 4000, 4)], "page_id long, good int")
    got = urls.judge_urls(pages, labels, []).groupBy("template", "verdict").count().collect()
    assert {tuple(r) for r in got} == {("news/*", "allow", 3960), ("spam/*", "block", 40)}


def test_small_alike_sections_are_judged_together(spark):
    """Four labelled urls alone would leave each bad section above the bar."""
    rows = [(i, f"http://big.net/{'spam' if i % 10 == 0 else 'news'}{i % 200}/{i}.html") for i in range(8000)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(0, 8000) if i // 200 % 10 == 0],
                                   "page_id long, good int")
    got = urls.judge_urls(pages, labels, []).collect()
    assert all(r.verdict == ("block" if r.template.startswith("spam") else "allow") for r in got)


def merged_by_hand(nodes):
    """The sums of ``merge_siblings`` for ``{(level, node): (n, g)}`` of one host, by loops over all siblings."""
    spread = lambda p: max(p * (1 - p), 0.01)
    families = defaultdict(list)
    for (level, node), (n, g) in nodes.items():
        above = nodes.get((level - 1, node.rpartition("/")[0]))
        usual = above[1] / above[0] if above else 0
        if above and abs(g - n * usual) - 0.5 > 4 * sqrt(n * spread(usual)):
            families[level, node.rpartition("/")[0], g / n > usual].append((int(100 * g / n + 0.5), node, n, g))
    sums = dict(nodes)
    for (level, _, _), family in families.items():
        branches, last = [], None
        for cell in sorted({c for c, *_ in family}):
            members = [m for m in family if m[0] == cell]
            n, g = sum(m[2] for m in members), sum(m[3] for m in members)
            if last is None or (abs(g / n - last[1] / last[0])
                                > 2 * sqrt(spread((g + last[1]) / (n + last[0])) * (1 / n + 1 / last[0]))):
                branches.append([])
            branches[-1] += members
            last = n, g
        for members in branches:
            for _, node, _, _ in members:
                sums[level, node] = sum(m[2] for m in members), sum(m[3] for m in members)
    return sums


def test_merged_siblings_equal_brute_force(spark):
    draw = random.Random(5)
    nodes = defaultdict(lambda: (0, 0))
    for a in range(12):
        for b in range(15):
            n = draw.choice([1, 4, 30, 200])
            g = sum(draw.random() < [0.05, 0.1, 0.5, 0.9, 0.95][(a + b) % 5] for _ in range(n))
            for key in [(0, ""), (1, f"a{a}"), (2, f"a{a}/b{b}")]:
                nodes[key] = nodes[key][0] + n, nodes[key][1] + g
    table = spark.createDataFrame([("h", *k, n, float(g)) for k, (n, g) in nodes.items()],
                                  "host string, level int, node string, n long, g double")
    got = {(r.level, r.node): (r.branch_n, r.branch_g) for r in urls.merge_siblings(table).collect()}
    expected = merged_by_hand(dict(nodes))
    assert got == expected and expected != dict(nodes)


def test_very_long_urls(spark):
    """Many segments, one huge segment and a huge query on one host."""
    rows = [(1, "http://a.net/" + "x/" * 2000), (2, "http://a.net/" + "y" * 200_000), (3, "http://a.net/z?" + "q" * 200_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.page_id: (len(r.path), r.verdict) for r in
           urls.judge_urls(pages, spark.createDataFrame([], "page_id long, good int"), []).collect()}
    assert got == {1: (4001, "allow"), 2: (200_001, "allow"), 3: (2, "allow")}
