"""Text statistics against plain Python, and held-out accuracy of the rules."""

import random
import re

from shoplens.llm import quality

TEXTS = [None, "", " \n\t ", "one", "a b c a b c d", "a a a a a", "x y z\nx y z\n\n \nq", "é|ü <b> #1 $2\r\nNaïve! ok?",
         "a b c d a b c e b c d", "word " * 4000, " ".join(map(str, range(3000)))]


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen, twice = set(), set()
    for w in windows:
        (twice if w in seen else seen).add(w)
    covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_statistics(spark):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choices(["a ", "b ", "c ", "\n", "*"], k=rng.randint(0, 60))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    got = quality.text_statistics(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            for r in got} == {i: by_hand(t) for i, t in enumerate(texts)}


def made_up(rng, bad):
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 90))]
    return " ".join(w + "**" if bad else w for w in words)


def test_rules_tell_bad_from_good(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, i % 4 == 0), int(i % 4 != 0)) for i in range(800)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 500], "doc_id long, quality int")
    judged, rules = quality.judge_documents(docs, labels)
    kept = {r.doc_id: r.kept for r in judged.collect()}
    right = sum(kept[i] == bool(q) for i, _, q in rows if i >= 500)
    assert rules and right >= 0.98 * 300


def test_without_labels_only_the_base_rule_rejects(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(60)))), (1, "short"), (None, None)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    judged, rules = quality.judge_documents(docs, labels)
    assert rules == [] and sorted(r.kept for r in judged.collect()) == [False, False, True]
    assert quality.judge_documents(docs.limit(0), labels)[0].count() == 0
