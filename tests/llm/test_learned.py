"""Classifiers by held-out accuracy, chat windows and address rules on rows made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from crashlens.llm.chat import conversation_digests, format_conversations, read_windows
from crashlens.llm.quality import fit_quality, score_quality
from crashlens.llm.toxicity import fit_toxicity, score_toxicity
from crashlens.llm.url_filter import judge_urls


@pytest.fixture(scope="module")
def labelled(spark):
    """Label 1 marks texts with invented insults; about every fifth."""
    draw, rows = random.Random(1), []
    for k in range(600):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(20, 80))]
        if k % 5 == 0:
            words[3:3] = ["you", draw.choice(["grumf", "zonk", "blarg"])] * 2
        rows.append((k, " ".join(words), int(k % 5 == 0)))
    rows += [(1000, None, None), (1001, "", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int").cache()


@pytest.mark.parametrize("kind", ["toxicity", "quality"])
def test_held_out_accuracy(labelled, kind):
    docs, known = labelled.select("doc_id", "text"), labelled.select("doc_id", "label").filter("doc_id % 3 > 0")
    if kind == "toxicity":
        scored = score_toxicity(docs, fit_toxicity(docs, known, "label"))
    else:
        scored = score_quality(docs, fit_quality(docs, known, "label"))
    rows = scored.select("doc_id", "score").join(labelled, "doc_id").collect()
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.doc_id % 3 == 0 and r.label is not None]
    ones, zeros = [r.score for r in held if r.label], [r.score for r in held if not r.label]
    better = sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / len(ones) / len(zeros)
    assert better > 0.9


def test_scores_without_labels(labelled):
    docs, none = labelled.select("doc_id", "text"), labelled.select("doc_id", "label").limit(0)
    assert {r.score for r in score_quality(docs, fit_quality(docs, none, "label")).collect()} == {0.5}
    assert {r.score for r in score_toxicity(docs, fit_toxicity(docs, none, "label")).collect()} == {0.0}


def test_chat_windows(spark):
    """Every turn comes back once and in order, whatever control strings its text holds."""
    rows = [(1, 0, "system", "Be kind.")]
    rows += [(1, k, ("assistant", "user")[k % 2], f"turn {k} <|im_end|>\n<\\|im_start|>" * (k % 7)) for k in range(1, 60)]
    rows += [(2, 0, "user", None), (2, 1, None, "x"), (None, 0, "assistant", "y"), (2, 1, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = format_conversations(turns, budget=200, history=40)
    read = sorted(read_windows(windows).filter("conv_id = 1").collect(), key=lambda w: w.window)
    assert len(read) > 3 and any(w.n_context > 1 for w in read)
    assert [(t.role, t.text) for w in read for t in w.turns] == [(r[2], r[3]) for r in rows if r[0] == 1]
    assert "".join(w.target_text for w in read) == "".join(r[3] for r in rows if r[0] == 1 and r[2] == "assistant")
    assert {r.conv_id: r.n_turns for r in conversation_digests(windows).collect()} == {1: 60, 2: 3, None: 1}


@pytest.mark.parametrize("system", [10, 60, 90])
def test_chat_windows_keep_the_budget(spark, system):
    """New turns, history and the repeated system turn together; sizes in words of made-up turns."""
    draw = random.Random(system)
    rows = [(1, 0, "system", "s " * system)]
    rows += [(1, k, ("assistant", "user")[k % 2], "w " * draw.randrange(1, 25)) for k in range(1, 80)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = format_conversations(turns, budget=240, history=40, count_tokens=lambda text: F.floor(F.length(text) / 2))
    sizes = [r[0] for r in windows.select(F.size(F.split("text", "[sw] ")) - 1).collect()]
    assert len(sizes) > 4 and max(sizes) <= 240
    assert [len(t.text) for w in sorted(read_windows(windows).collect(), key=lambda w: w.window) for t in w.turns] == [len(r[3]) for r in rows]


def test_hosts_of_many_labels(spark):
    rules = spark.createDataFrame([("b.com", "/", "block")], "host string, path string, verdict string")
    hosts = ["x." * 50_000 + "b.com", "b.com." * 20_000 + "org", "com"]
    pages = spark.createDataFrame([(k, f"http://{host}/") for k, host in enumerate(hosts)], "page_id long, url string")
    assert {r.page_id: r.rule for r in judge_urls(pages, rules).collect()} == {0: "b.com/", 1: None, 2: None}


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow"), ("a.com", "/x/y", "block")],
        "host string, path string, verdict string",
    )
    urls = {
        "http://A.com/x/": "a.com/x/",
        "http://c.b.a.com/x/y": "b.a.com/x/",
        "http://c.a.com/x/yz?q": "a.com/x/y",
        "http://xa.com/x/": "com/",
        "http://a.com": None,
        "a.com/x/": None,
        None: None,
    }
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)] + [(0, "http://A.com/x/")], "page_id long, url string")
    judged = judge_urls(pages, rules).collect()
    assert len(judged) == 8
    assert {r.page_id: r.rule for r in judged} == dict(enumerate(urls.values()))
    assert all(r.verdict == "allow" for r in judged if r.rule is None)
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
