"""Source mixing, spelling variants and phrases against plain Python versions, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crashlens.llm.mixing import mix_sources
from crashlens.llm.phrases import mine_phrases
from crashlens.llm.spelling import group_variants, letter_runs


def targets(sizes, weights, share, most):
    """Share out words by weight; what is above a source's limit is shared out again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, goal = set(), share * sum(sizes.values())
    while True:
        rest = goal - sum(most * sizes[s] for s in full)
        total = sum(weight[s] for s in names if s not in full)
        found = {s: most * sizes[s] if s in full else rest * weight[s] / total for s in names}
        above = {s for s in names if s not in full and found[s] > most * sizes[s] + 1e-9}
        if not above:
            return found
        full |= above


@pytest.mark.parametrize("weighted", [False, True])
def test_mix_reaches_its_targets(spark, weighted):
    draw = random.Random(5)
    rows = [(k, "w " * draw.randint(1, 90), draw.choice(["a", "a", "a", "b", "c", "d", None]), draw.choice([1, 1, 3])) for k in range(700)]
    rows += [(700, None, "a", 1), (701, " \n", "b", 1), (None, "x y", "c", None), (3, rows[3][1], rows[3][2], 1), (702, "", "empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    mixed = mix_sources(docs, (5, 2, 1), 1.5, weight_col="size" if weighted else None).join(docs.select("doc_id", "source").distinct(), "doc_id")
    found = mixed.collect()
    assert len(found) == len(rows) - 1  # the row without an id joins nothing
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    expected = targets(sizes, (5, 2, 1), 1.5, 2)
    taken = Counter()
    for r in {tuple(r) for r in found}:
        assert r[5] in (0, r[1], 2 * r[1]) and r[2] == sizes[r[6]] and r[3] == pytest.approx(expected[r[6]])
        taken[r[6]] += r[5]
    for source in ("a", "b", "d", None):
        assert taken[source] == pytest.approx(expected[source], rel=0.02, abs=90 if source == rows[3][2] else 2)
    if weighted:
        share = {w: [0, 0] for w in (1, 3)}
        for r in found:
            if r.doc_id < 700 and r.source == "a":
                share[rows[r.doc_id][3]][0] += r.taken
                share[rows[r.doc_id][3]][1] += r.size
        assert share[3][0] / share[3][1] > 1.2 * share[1][0] / share[1][1]


def test_mix_is_repeatable_and_takes_no_rows(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), F.col("id").cast("int")).alias("text"), F.lit("s").alias("source"))
    first, second = (sorted(map(tuple, mix_sources(d, (1,), 0.3).collect())) for d in (docs, docs.repartition(7)))
    assert first == second
    assert mix_sources(docs.limit(0), (1,)).collect() == []


def near(a, b):
    """Whether two different words differ by one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(occurrences):
    count = {w: n for w, n in Counter(w for w in occurrences if len(w) >= 5).items() if n >= 3}
    close = {w: [v for v in count if near(w, v)] for w in count}
    form = {}
    for w in count:
        best = min(close[w], key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= 2 * count[w] else None
    for w in count:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, count[w], len(close[w]), count.get(form[w])


def test_variants_match_all_pairs(spark):
    draw = random.Random(2)
    base = ["".join(draw.choices("aabé", k=draw.randint(4, 7))) for _ in range(60)]
    words = [w for w in base for _ in range(draw.choice([2, 3, 4, 7, 15, 40]))]
    words += ["hello"] * 9 + ["helo", "hell"] * 5 + ["hellos"] * 4
    texts = [" ".join(words[::2]).upper().replace("É", "é"), "3".join(words[1::2]), None, "", "; -"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    found = group_variants(letter_runs(docs)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(variants(words), key=str)
    assert group_variants(letter_runs(docs.limit(0))).collect() == []


def phrases(rows, wanted, least):
    """Every phrase counted and scored."""
    for lang in {lang or "und" for lang, _ in rows}:
        count, words = Counter(), 0
        for name, text in rows:
            if (name or "und") == lang:
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
                    found = re.findall(r"[^\x20\x09]+", piece)
                    words += len(found)
                    count.update(tuple(found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
        able = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = defaultdict(int)
        for p, a in able.items():
            for i in range(len(p)):
                for j in range(i + 1, len(p) + 1):
                    if j - i < len(p):
                        covered[p[i:j]] = max(covered[p[i:j]], a)
        scored = []
        for p, a in able.items():
            score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            if 100 * covered[p] < 80 * a:
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:wanted], 1):
            yield lang, rank, phrase.decode(), -a, left, right, words, -score


@pytest.mark.parametrize("wanted", [5, 40, 2000])
def test_phrases_match_a_full_count(spark, wanted):
    draw = random.Random(9)
    fixed = ["New York city hall", "to be or not", "été chaud", "in the", "of the old town", "a a a a"]
    rows = []
    for k in range(240):
        parts = [draw.choice(fixed) if draw.random() < 0.4 else draw.choice("the of in a to city old x y z".split()) for _ in range(60)]
        rows.append((draw.choice(["en", "en", "de", None]), "".join(p + draw.choice([" ", " ", "  \t", ", ", ".\n"]) for p in parts)))
    rows += [("en", None), ("fr", ""), ("fr", "one two")]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("score", F.lit("x"))
    found = mine_phrases(docs, wanted, 6).collect()
    assert sorted(map(tuple, found)) == sorted(phrases(rows, wanted, 6))


def test_phrases_of_no_rows(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
