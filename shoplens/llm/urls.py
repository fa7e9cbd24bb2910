"""Filter urls by fixed rules and by learned path templates.

Each host's paths form a tree.  Segments that rarely repeat, such as article
numbers, become wildcards, so that urls of one kind share a template.  Labelled
urls give every node of the tree a share of good pages; a node whose share
does not differ from its parent's counts as the same branch and takes the
parent's estimate.  Siblings that clearly differ from their parent and are
alike merge into one branch, so that many small sections are judged together.
Templates whose smoothed share is too low are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import written

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Host in lower case: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path after the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (``host/path`` prefix, verdict) that fits, as a struct, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    tests = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        tests.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*tests) if tests else F.lit(None).cast("struct<rule:string,verdict:string>")


def add_templates(urls: DataFrame, min_rows: int = 20) -> DataFrame:
    """Add ``template``: the url's path with ``*`` for its variable segments.

    ``urls`` has ``host`` and ``path``.  A segment stays literal if ``min_rows``
    of the host's urls have it at its place, whatever the host's size, so a
    small section of a large host is judged like one of a small host.  Other
    segments become ``*``.
    """
    parts = F.split(F.regexp_replace("path", "^/|/$", ""), "/")
    places = (urls.groupBy("host", "path").agg(F.count("*").alias("rows"))
              .select("host", "path", "rows", F.posexplode(parts).alias("place", "segment")))
    literals = (places.groupBy("host", "place", "segment").agg(F.sum("rows").alias("total"))
                .where(F.col("total") >= min_rows)
                .select("host", "place", "segment", F.col("segment").alias("literal")))
    named = F.struct("place", F.coalesce("literal", F.lit("*")).alias("name"))
    templates = (places.join(literals, ["host", "place", "segment"], "left")
                 .groupBy("host", "path").agg(F.sort_array(F.collect_list(named)).alias("parts"))
                 .select("host", "path", F.concat_ws("/", "parts.name").alias("template")))
    return urls.drop("template").join(templates, ["host", "path"])


def _nodes(template: str) -> Column:
    """The nodes from the host's root to the template's own, one text for each."""
    parts = F.split(template, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.concat_ws("/", F.slice(parts, 1, n)))


def merge_siblings(nodes: DataFrame, apart_z: float = 4.0, merge_z: float = 2.0) -> DataFrame:
    """Add ``branch_n`` and ``branch_g`` to ``nodes``: sums over a node and the siblings merged with it.

    ``nodes`` has ``host``, ``level``, ``node`` and the counts ``n`` of labelled
    and ``g`` of good urls.  Only nodes that lie ``apart_z`` standard errors
    from their parent's share take part, so that nodes with a few unlucky
    labels aren't put together.  They are summed by hundredths of their share,
    at most 101 rows a parent, and neighbouring rows merge if they lie within
    ``merge_z`` standard errors of each other.
    """
    family = ["host", "level", "parent", "better"]
    parents = nodes.select("host", (F.col("level") + 1).alias("level"), F.col("node").alias("parent"),
                           (F.col("g") / F.col("n")).alias("usual"))
    spread = lambda share: F.greatest(share * (1 - share), F.lit(0.01))
    apart = (nodes.withColumn("parent", F.regexp_replace("node", "/?[^/]*$", ""))
             .join(parents, ["host", "level", "parent"])
             .where(F.abs(F.col("g") - F.col("n") * F.col("usual")) - 0.5
                    > apart_z * F.sqrt(F.col("n") * spread(F.col("usual"))))
             .select(*family[:3], "node", "n", "g", (F.col("g") / F.col("n") > F.col("usual")).alias("better"),
                     F.round(100 * F.col("g") / F.col("n")).cast("int").alias("cell")))
    by_share = Window.partitionBy(*family).orderBy("cell")
    n, g = F.col("cell_n"), F.col("cell_g")
    last_n, last_g = F.lag(n).over(by_share), F.lag(g).over(by_share)
    differs = (F.abs(g / n - last_g / last_n)
               > merge_z * F.sqrt(spread((g + last_g) / (n + last_n)) * (1 / n + 1 / last_n)))
    branch = Window.partitionBy(*family, "branch")
    cells = (apart.groupBy(*family, "cell").agg(F.sum("n").alias("cell_n"), F.sum("g").alias("cell_g"))
             .withColumn("starts", F.coalesce(differs.cast("int"), F.lit(0)))
             .withColumn("branch", F.sum("starts").over(by_share))
             .select(*family, "cell", F.sum(n).over(branch).alias("branch_n"), F.sum(g).over(branch).alias("branch_g")))
    merged = apart.join(cells, [*family, "cell"]).select("host", "level", "node", "branch_n", "branch_g")
    return (nodes.join(merged, ["host", "level", "node"], "left")
            .withColumn("branch_n", F.coalesce("branch_n", "n")).withColumn("branch_g", F.coalesce("branch_g", "g")))


def template_verdicts(urls: DataFrame, min_purity: float = 0.5, prior_rows: float = 10.0,
                      merge_z: float = 2.0) -> DataFrame:
    """``(host, template, purity, accepted)`` for every template of ``urls``.

    ``urls`` has ``host``, ``template`` and ``good`` (1, 0 or null: no label).
    A node whose share of good urls is within ``merge_z`` standard errors of
    the estimate above it merges with that branch; another takes the share of
    itself and the siblings merged with it, smoothed by ``prior_rows`` rows at
    the estimate above.  The roots start
    from the share over all hosts, and from 1 if nothing is labelled.
    """
    labelled = urls.where(F.col("good").isNotNull())
    nodes = merge_siblings(written(
        labelled.groupBy("host", "template").agg(F.count("*").alias("n"), F.sum("good").cast("double").alias("g"))
        .select("host", F.posexplode(_nodes("template")).alias("level", "node"), "n", "g")
        .groupBy("host", "level", "node").agg(F.sum("n").alias("n"), F.sum("g").alias("g")), "url-nodes"), merge_z=merge_z)
    overall = labelled.agg(F.coalesce(F.avg("good"), F.lit(1.0)).alias("overall"))
    steps = (urls.select("host", "template").distinct()
             .select("host", "template", F.posexplode(_nodes("template")).alias("level", "node"))
             .join(nodes, ["host", "level", "node"], "left")
             .groupBy("host", "template")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "level", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "g", "branch_n", "branch_g")])))
                 .alias("steps")))

    def refine(above, x):
        error = F.sqrt(F.greatest(above * (1 - above), F.lit(0.01)) / F.greatest(x["n"], F.lit(1)))
        differs = (x["n"] > 0) & (F.abs(x["g"] / F.greatest(x["n"], F.lit(1)) - above) > merge_z * error)
        own = (x["branch_g"] + prior_rows * above) / (x["branch_n"] + prior_rows)
        return F.when(differs, own).otherwise(above)

    purity = F.aggregate("steps", F.col("overall").cast("double"), refine)
    return (steps.crossJoin(F.broadcast(overall)).select("host", "template", purity.alias("purity"))
            .withColumn("accepted", F.col("purity") >= min_purity))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]],
               id_col: str = "page_id") -> DataFrame:
    """``(id, host, path, rule, template, verdict)`` for every row of ``pages``.

    ``labels`` holds ``(id, good)`` for some pages; several labels of a page
    count by their mean.  Fixed rules win over templates.  Null urls and urls
    without ``://`` have an empty host and path and are judged like others.
    """
    url = F.col("url")
    marks = labels.groupBy(id_col).agg(F.avg("good").alias("good"))
    urls = add_templates(pages.select(id_col, host_of(url).alias("host"), path_of(url).alias("path")))
    verdicts = template_verdicts(urls.join(marks, id_col, "left"))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    return (urls.join(verdicts, ["host", "template"]).withColumn("_rule", found)
            .select(id_col, "host", "path", F.col("_rule.rule").alias("rule"), "template",
                    F.coalesce("_rule.verdict", F.when(F.col("accepted"), "allow").otherwise("block"))
                    .alias("verdict")))
