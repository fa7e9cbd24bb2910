"""Quality rules learned as an ordered list of threshold conditions.

Text statistics are Spark expressions.  Sequential covering then learns from
labelled rows: it grows a conjunction of thresholds that picks out bad
documents, prunes it on rows held back, removes what it covers and starts
again.  Each step is one grouped count over binned statistics, so all labelled
rows take part, and the outcome is a plain conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
BINS = 16


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts of words, symbols and repetition; a null text counts as empty.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    at least twice in the text.  Windows are sorted by hash next to their
    positions, so the work grows with n log n, not with the square.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.col("_words")
    windows = F.when(F.size(words) > 2, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
    placed = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    same = lambda x, i: F.coalesce(F.get(F.col("_placed"), i)["h"] == x["h"], F.lit(False))
    repeated = F.sort_array(F.transform(
        F.filter("_placed", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))
    covered = F.aggregate(
        F.transform("_at", lambda p, j: F.least(
            F.lit(3), F.coalesce(F.get(F.col("_at"), j + 1) - p, F.lit(3))).cast("long")),
        F.lit(0).cast("long"), lambda a, x: a + x)
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    return (docs
            .withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
            .withColumn("_lines", lines)
            .withColumn("_windows", windows)
            .withColumn("_placed", placed)
            .withColumn("_at", repeated)
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", count("[#*$%&|<>]"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .withColumn("n_distinct_words", F.size(F.array_distinct("_words")).cast("long"))
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_capitals", count(r"\p{Lu}"))
            .withColumn("n_marks", count("[!?]"))
            .drop("_words", "_lines", "_windows", "_placed", "_at"))


STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_distinct_words", "n_lines", "n_capitals", "n_marks"]


def base_failed() -> Column:
    """Too short, or over half of the words repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def features() -> dict[str, Column]:
    """The measures that rules may test, from the columns of :func:`text_statistics`."""
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "repeat_share": per_word("n_repeat_words"),
        "distinct_share": per_word("n_distinct_words"),
        "capitals_per_word": per_word("n_capitals"),
        "marks_per_word": per_word("n_marks"),
        "duplicate_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }


@dataclass(frozen=True)
class Test:
    """``feature >= threshold`` when ``above``, else ``feature < threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = features()[self.feature]
        return value >= self.threshold if self.above else value < self.threshold


def _all(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, columns, F.lit(True))


def verdict(rules: list[list[Test]]) -> Column:
    """True for documents to keep: the first rule that fits rejects."""
    out = F.lit(True)
    for tests in reversed(rules):
        out = F.when(_all([t.column() for t in tests]), F.lit(False)).otherwise(out)
    return out


def learn_rules(labelled: DataFrame, label_col: str = "quality", min_rows: int = 20,
                min_precision: float = 0.95, max_tests: int = 3) -> list[list[Test]]:
    """Learn an ordered rule list that picks out rows labelled 0.

    ``labelled`` has the columns of :func:`text_statistics` and a label of 0
    or 1; rows with a null label are ignored and repeated rows count again.
    A rule stays if at least ``min_precision`` of the rows it covers, held-back
    rows included, are bad.  Covering ends at the first rule that does not, or
    when fewer than ``min_rows`` bad rows would be covered.  Without labels of
    both kinds there are no rules, so everything is kept.
    """
    names = list(features())
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        *[c.alias(n) for n, c in features().items()], (F.col(label_col) == 0).alias("bad"),
        (F.pmod(F.xxhash64(*STATISTICS), F.lit(3)) == 0).alias("held"))
    cuts = rows.groupBy("bad").agg(*[F.percentile_approx(n, [i / BINS for i in range(1, BINS)]).alias(n)
                                     for n in names]).collect()
    if len(cuts) < 2:
        return []
    # Cut points of both classes: bad rows are few, and lie where good rows do not.
    cuts = {n: sorted({x for r in cuts for x in r[n]}) for n in names}
    binned = written(rows.select("bad", "held", *[
        sum((F.when(F.col(n) >= x, 1).otherwise(0) for x in cuts[n]), F.lit(0)).alias(n)
        for n in names]), "quality-bins").cache()

    def fits(tests):
        return _all([F.col(n) >= b if above else F.col(n) < b for n, above, b in tests])

    def totals(left, tests):
        """(bad, good) rows under each prefix of ``tests``, on the held-back rows and on all."""
        got = left.groupBy("bad").agg(*[F.count(F.when(fits(tests[:i]) & on, 1)).alias(f"{k}{i}")
                                        for i in range(1, len(tests) + 1)
                                        for k, on in (("h", F.col("held")), ("a", F.lit(True)))]).collect()
        by = {r["bad"]: r for r in got}
        return {(k, i): tuple(by[b][f"{k}{i}"] if b in by else 0 for b in (True, False))
                for k in "ha" for i in range(1, len(tests) + 1)}

    rules, left = [], binned
    while True:
        tests: list[tuple[str, bool, int]] = []
        while len(tests) < max_tests:
            test = _best_test(left.where(~F.col("held") & fits(tests)), names, min_rows)
            if test is None:
                break
            tests.append(test)
        if not tests:
            break
        seen = totals(left, tests)
        worth = lambda i: (seen["h", i][0] - seen["h", i][1]) / max(1, sum(seen["h", i]))
        size = max(range(1, len(tests) + 1), key=lambda i: (round(worth(i), 2), -i))
        bad, good = seen["a", size]
        if bad < min_rows or bad < min_precision * (bad + good):
            break
        tests = tests[:size]
        rules.append([Test(n, above, cuts[n][b - 1]) for n, above, b in tests])
        left = left.where(~fits(tests))
    binned.unpersist()
    return rules


def _best_test(rows: DataFrame, names: list[str], min_rows: int) -> tuple[str, bool, int] | None:
    """The threshold that gains most information about bad rows among ``rows``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("bin")) for n in names]))
    counts: dict[str, dict[int, list[int]]] = {n: {} for n in names}
    for r in (rows.select("bad", pairs.alias("x")).groupBy("x.name", "x.bin")
              .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()):
        counts[r["name"]][r["bin"]] = [r["bad"], r["good"]]
    bad, good = (sum(c[i] for c in counts[names[0]].values()) for i in (0, 1))
    if bad < min_rows or not good:
        return None
    start, best, found = log2(bad / (bad + good)), 0.0, None
    for name in names:
        for edge in range(1, max(counts[name], default=0) + 1):
            for above in (True, False):
                inside = [c for b, c in counts[name].items() if (b >= edge) == above]
                b, g = sum(c[0] for c in inside), sum(c[1] for c in inside)
                if b >= min_rows and b * (log2(b / (b + g)) - start) > best + 1e-9:
                    best, found = b * (log2(b / (b + g)) - start), (name, above, edge)
    return found


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                    label_col: str = "quality") -> tuple[DataFrame, list[list[Test]]]:
    """Statistics and verdicts per document, and the rules learned for them.

    The statistics are written once and serve both learning and judging.  The
    result has ``id_col``, the counts of :func:`text_statistics`,
    ``base_failed``, ``accepted`` by the learned rules, and ``kept`` by both;
    null and empty texts fail the base rule.
    """
    stats = written(text_statistics(docs.select(id_col, "text")).drop("text"), "text-statistics")
    marked = stats.join(labels.select(id_col, label_col), id_col)
    rules = learn_rules(marked, label_col)
    return stats.select(id_col, *STATISTICS, base_failed().alias("base_failed"), verdict(rules).alias("accepted"),
                        (~base_failed() & verdict(rules)).alias("kept")), rules
