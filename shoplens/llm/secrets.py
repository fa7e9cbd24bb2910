"""Find credentials in texts through an inverted index of character trigrams.

Each rule's pattern implies trigrams that any match must hold.  The documents'
postings for those trigrams are intersected, and only the documents that pass
are searched with the rule's pattern.  A rule without such trigrams, such as a
long run of hexadecimal digits, searches every text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named pattern; a match counts if ``group`` has at least ``least`` characters.

    ``pattern`` must read the same in Java and Python, without back-references.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # A maximal run shorter than this would be dropped anyway.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("repo_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("bearer", r"(?i)authorization:\x20*bearer\x20+[A-Za-z0-9._~+/=-]{16,}"),
)
RULES = BASE_RULES + MORE_RULES


def mandatory_trigrams(pattern: str) -> list[frozenset[str]]:
    """The trigram query of a pattern, in lower case: any set, with all its trigrams.

    An empty set means that a match may lack every trigram.
    """
    import re._parser as parser

    def runs(items) -> list[list[str]]:
        """Alternatives, each a list of literal runs; "" parts two runs."""
        found = [[""]]
        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                nexts = [[chr(value).lower()]]
            elif name == "SUBPATTERN":
                nexts = runs(value[-1])
            elif name == "BRANCH":
                nexts = [r for branch in value[1] for r in runs(branch)]
            elif name == "MAX_REPEAT" and value[0] == value[1] == 1:
                nexts = runs(value[2])
            else:
                nexts = [["", ""]]
            found = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in found for b in nexts]
        return found

    queries = {frozenset(run[i:i + 3] for run in alternative for i in range(len(run) - 2))
               for alternative in runs(parser.parse(pattern))}
    return sorted(queries, key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...], id_col: str = "doc_id") -> DataFrame:
    """``(id, kinds)``: the indexed rules that may match each document.

    Postings are kept for the rules' own trigrams only, one row per trigram
    and document, and are counted per query, so no trigram's list is gathered.
    """
    spark = docs.sparkSession
    queries = [(rule.kind, n, sorted(grams)) for rule in rules
               for n, grams in enumerate(mandatory_trigrams(rule.pattern))]
    grams = sorted({g for _, _, q in queries for g in q})
    lower = F.lower(F.col("text"))
    postings = (docs.select(F.col(id_col).alias("_id"), lower.alias("text"))
                .select("_id", F.explode(F.array_compact(F.array(*[
                    F.when(F.contains("text", F.lit(g)), F.lit(g)) for g in grams]))).alias("gram"))
                .distinct())
    wanted = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(g).alias("gram"), F.lit(k).alias("kind"), F.lit(n).alias("query"),
                 F.lit(len(q)).alias("size")) for k, n, q in queries for g in q])))
    return (postings.join(F.broadcast(wanted), "gram")
            .groupBy("_id", "kind", "query").agg(F.count("*").alias("hits"), F.first("size").alias("size"))
            .where("hits = size")
            .groupBy("_id").agg(F.collect_set("kind").alias("_kinds")))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """All counted matches of ``rule`` as (start, order, end, kind) in code points.

    Cutting the text at the matches gives the stretches between them, and the
    running lengths of both give the positions.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    tested = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("hit"), tested.alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,order:int,end:int,kind:string>>").alias("spans"))

    def step(state, x):
        begin = state["at"] + F.char_length(x["gap"])
        end = begin + F.coalesce(F.char_length(x["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        counts = F.coalesce(F.char_length(x["part"]) >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(counts, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(steps, start, step, lambda s: s["spans"])
                  ).otherwise(start["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id") -> DataFrame:
    """Add ``secrets``: spans ``(start, order, end, kind)`` sorted by start, then rule.

    Positions count code points and ``end`` is exclusive.  Spans of one rule
    never overlap; those of two rules may.  A null or empty text has none,
    null and repeated ids are searched like others, and all other columns stay.
    """
    indexed = tuple(r for r in rules if all(mandatory_trigrams(r.pattern)))
    found = candidates(docs, indexed, id_col)
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    spans = [F.when(F.array_contains("_kinds", r.kind), _spans(text, r, n)).otherwise(none)
             if r in indexed else _spans(text, r, n) for n, r in enumerate(rules)]
    return (docs.join(found, docs[id_col].eqNullSafe(found["_id"]), "left")
            .withColumn("_kinds", F.coalesce("_kinds", F.array().cast("array<string>")))
            .withColumn("secrets", F.sort_array(F.concat(*spans)))
            .drop("_id", "_kinds"))


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every secret replaced by ``mark``; overlapping spans share one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(state, x):
        gap = F.substring(text, state["at"] + 1, x["start"] - state["at"])
        return F.when(x["start"] >= state["at"], F.struct(
            F.concat(state["out"], gap, F.lit(mark)).alias("out"), x["end"].alias("at"))
        ).otherwise(F.struct(state["out"].alias("out"), F.greatest(state["at"], x["end"]).alias("at")))

    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text) - s["at"]))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, rest)).otherwise(text)


def span_list(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
