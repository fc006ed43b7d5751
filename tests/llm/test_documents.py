"""Document operators against plain Python versions of the same rules, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crashlens.llm.candidates import link_items, meeting_items, shared_buckets, star_pairs
from crashlens.llm.decontaminate import drop_contaminated, find_contamination
from crashlens.llm.divergence import judge_quality, text_measures
from crashlens.llm.lines import REACH, all_similar, drop_repeated_lines, line_hashes, simhashes, within_edits
from crashlens.llm.near_duplicates import drop_near_duplicates, link_near_duplicates
from crashlens.llm.text import text_buffer
from crashlens.sources.storage import ensure_checkpoint_dir

PROSE = " ".join(f"word{i % 37} and the other{i % 11} of it" for i in range(60))
#: Made-up rows: null id, null, blank, repeated and clashing columns.
ODD = [(1, PROSE, "x"), (2, None, None), (3, "", "x"), (4, " \n\t ", "x"), (5, PROSE, "x"), (5, PROSE, "x"), (None, "a b", "x"), (7, "The. #!*", None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, score string").cache()


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", folded(text))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(rows, size, similarity):
    """Least id reachable over links, by comparing all pairs."""
    sets = {k: shingles(t, size) for k, t in rows}
    least = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                union = len(sets[a] | sets[b])
                if union and len(sets[a] & sets[b]) >= similarity * union and least[a] > least[b]:
                    least[a], changed = least[b], True
    return {k: (len(sets[k]), least[k]) for k in sets}


def test_near_duplicates_match_all_pairs(spark):
    base = [f"w{i}" for i in range(60)]
    rows = [(0, "alone in the world"), (1, ""), (2, None), (3, "one"), (4, "One"), (5, "two words"), (6, "two words")]
    for k in range(30):  # copies that drift away from the original, more than a small bucket's worth
        words = list(base)
        for j in range(k // 6):
            words[(7 * k + 13 * j) % 60] = f"new{k}_{j}"
        rows.append((10 + k, " ".join(words)))
    found = link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 0.8, 2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows, 2, 0.8)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_large_buckets_lose_no_link(spark):
    """Many groups in one bucket, most of them far from its central member."""
    codes = [c - (1 << 63) for c in random.Random(3).sample(range(1 << 12), 700)]  # negative as signed numbers
    least = dict(enumerate(codes))
    near = {a: [b for b, y in enumerate(codes) if (x ^ y).bit_count() <= 1] for a, x in enumerate(codes)}
    for _ in codes:
        least = {a: min(least[b] for b in near[a]) for a in near}
    items = spark.createDataFrame(list(enumerate(codes)), "item long, code long").cache()

    def confirm(pairs):
        a, b = (items.select(F.col("item").alias(k), F.col("code").alias(f"code_{k}")) for k in "ab")
        return pairs.join(a, "a").join(b, "b").filter("bit_count(code_a ^ code_b) <= 1").select("one", "other")

    entries = items.select(F.lit(1).cast("long").alias("bucket"), "item")
    ensure_checkpoint_dir(spark)
    shared = shared_buckets(entries).checkpoint()
    found = link_items(shared, star_pairs(shared), items.select("item", F.array("code").alias("bits"), F.lit(0.5).alias("reach")), confirm)
    groups = {}
    for row in found.collect():
        groups.setdefault(row.group, set()).add(row.item)
    expected = {}
    for item, code in least.items():
        expected.setdefault(code, set()).add(item)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_items_of_too_different_size_are_no_candidates(spark):
    """Forty items alike but for their size, where only neighbours in size can be similar."""
    ensure_checkpoint_dir(spark)
    sizes = [(k, 2**k) for k in range(40)]
    items = spark.createDataFrame(sizes, "item long, full long")
    traits = items.select("item", F.array(F.lit(0).cast("long")).alias("bits"), F.lit(0).alias("reach"), (F.col("full") / 2).cast("long").alias("least"), "full")
    seen = []

    def confirm(pairs):
        seen.extend((r.a, r.b) for r in pairs.collect())
        return pairs.select("one", "other").filter("false")

    shared = shared_buckets(items.select(F.lit(1).cast("long").alias("bucket"), "item")).checkpoint()
    link_items(shared, star_pairs(shared).filter("false"), traits, confirm)
    assert set(seen) == {(k, k + 1) for k in range(39)}


def test_texts_are_compared_where_items_meet(spark):
    """A chain of items in two buckets, broken in the middle by their texts alone; no listed pair is a link."""
    ensure_checkpoint_dir(spark)
    items = spark.createDataFrame([(k, [(1 << k) - 1]) for k in range(60)], "item long, bits array<long>").withColumn("reach", F.lit(0.5))
    shared = shared_buckets(items.select(F.explode(F.expr("array(1L, 2L)")).alias("bucket"), "item")).checkpoint()
    stars = star_pairs(shared).filter("false")

    def texts_of(wanted):
        return wanted.select("item", F.col("item").cast("string").alias("text"))

    def similar(a, b):
        return {int(a), int(b)} != {29, 30}

    found = link_items(shared, stars, items, lambda pairs: pairs.select("one", "other").filter("false"), texts_of, similar)
    groups = {}
    for row in found.collect():
        groups.setdefault(row.group, set()).add(row.item)
    assert sorted(map(sorted, groups.values())) == [list(range(30)), list(range(30, 60))]


def test_near_duplicates_of_a_whole_table(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    found = link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 0.8, 2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows, 2, 0.8)


def test_texts_with_one_id_are_told_apart(spark):
    other = " ".join(f"else{i}" for i in range(30))
    rows = [(1, PROSE, 0), (2, PROSE, 1), (2, other, 2)]  # made-up rows: only the copy of the first goes
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, n int"))
    assert sorted(r.n for r in kept.collect()) == [0, 2]


def test_near_duplicates_of_odd_rows(odd):
    found = link_near_duplicates(odd)
    assert found.count() == len(ODD)
    kept = drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 2, 3, 4, None, 7])
    assert link_near_duplicates(odd.limit(0)).count() == 0


def contamination(docs, items):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text))

    passages = {}
    for item, text in items:
        w = words(text)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            passages.setdefault(tuple(w[i : i + size]), set()).add(item)
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(p) for p in passages}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in passages:
                    hit |= set(range(i, i + size))
                    found |= passages[tuple(w[i : i + size])]
        yield doc, len(w), len(hit), sorted(found)


def test_contamination_matches_search(spark):
    long = " ".join(f"item{i}" for i in range(25))
    items = [(1, "a b c"), (2, None), (3, "x"), (4, long), (5, ""), (1, "a b c"), (6, "q " * 12)]
    docs = [(1, "a b c a b"), (None, "X, y. x"), (3, None), (4, f"start {long[30:150]} end"), (4, "q " * 30), (6, " "), (7, "item1 item2")]
    d, b = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = [(r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in find_contamination(d, b).collect()]
    assert sorted(found, key=str) == sorted(contamination(docs, items), key=str)
    assert sorted(r.doc_id for r in drop_contaminated(d, b).collect()) == [3, 6, 7]
    assert drop_contaminated(d, b.limit(0)).count() == len(docs)


def test_repeated_lines(spark, odd):
    line = "on 12 May the ferry to the small island left late and came back empty, as it does each week in spring and autumn"
    rows = [(1, f"{line}\nown words"), (2, f"before\n{line.upper().replace('12', '31')}!\nafter"), (3, "short line\nshort line"), (4, line.replace("ferry", "bus"))]
    cleaned = {r.doc_id: (r.text, r.dropped_lines) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cleaned[1] == (rows[0][1], 0)
    assert cleaned[2] == ("before\nafter", 1)
    assert cleaned[3] == (rows[2][1], 0)
    result = drop_repeated_lines(odd)
    assert result.count() == len(ODD) and result.columns == [*odd.columns, "dropped_lines"]


def test_copied_blocks_go_whole(spark):
    one = "the harbour office opens at nine and closes when the last boat of the day has left"
    two = "visitors who arrive later find the key under the third stone beside the green door"
    block = f"Opening hours\n\nHarbour\n{one}\nNotes\n{two}\nThank you"
    rows = [
        (1, block),
        (2, block.replace("nine", "ten")),
        (3, f"Own heading\n{one}\nNotes\nOwn end"),
        (4, "Notes\nThank you"),
        (5, f"Own start\n{block}\n\n"),
    ]
    cleaned = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cleaned == {1: block, 2: "", 3: "Own heading\nOwn end", 4: rows[3][1], 5: "Own start\n\n"}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_limits():
    draw = random.Random(4)
    for _ in range(400):
        a, b = ("".join(draw.choices("abé", k=draw.randint(0, 9))) for _ in "ab")
        ends = ["".join(draw.choices("ab", k=draw.randint(0, 70))) for _ in "ab"]
        a, b = (ends[0] + text + ends[1] for text in (a, b))
        assert [within_edits(a, b, limit) for limit in range(12)] == [edits(a, b) <= limit for limit in range(12)]


def test_common_words_do_not_make_lines_alike():
    """Two made-up lines that share only their commonest words, which are most of each."""
    lines = [" ".join(f"the {side}{letter} of the and of the and" for letter in "abcdefghijklmnopqrst") for side in ("north", "south")]
    data, offsets = text_buffer(pa.array(lines))
    one, other = simhashes(line_hashes(data, offsets)[2], np.ones(2, bool))
    assert np.bitwise_count(one ^ other).sum() > 2 * REACH[1]


def test_similar_lines_match_all_pairs(spark):
    """Made-up lines of 8 to 19 words, each with a copy that has one or two other words."""
    draw = random.Random(8)
    lines = []
    for size in range(8, 20):
        for changed in (1, 2):
            words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(size)]
            copy = list(words)
            for at in draw.sample(range(size), changed):
                copy[at] = "other"
            lines += [" ".join(words), " ".join(copy)]
    expected = {
        b for b, y in enumerate(lines) if any(edits(x, y) <= int(0.2 * max(len(x), len(y)) + 1e-9) for x in lines[:b])
    }
    assert len(expected) > 15
    found = drop_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert {r.doc_id for r in found.collect() if r.dropped_lines} == expected


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    times, hit = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            hit |= {i, i + 1, i + 2}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit)


def test_text_measures(spark, odd):
    texts = [t for _, t, _ in ODD] + ["a b c a b c a", "x\nx\n\nx y", "# | é ß\x0b<>", "n " * 500]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in text_measures(rows).collect()}
    assert found == {k: measures(t) for k, t in enumerate(texts)}


def test_judged_quality(spark):
    common = {0: "the", 1: "of", 16: "the", 17: "and", 18: "to"}
    names = [a + b + c for a in "abcdefgh" for b in "iou" for c in ("lm", "stern", "ver", "nd", "rk", "ss", "t", "g.")]
    prose = " ".join(common.get(i % 33, name) for i, name in enumerate(names))
    noise = " ".join(f"#{i}|{i * 7}$%" for i in range(200))
    rows = spark.createDataFrame([(1, prose), (2, noise), (3, "too short"), (4, None), (5, " ".join(names))], "doc_id long, text string")
    judged = {r.doc_id: r for r in judge_quality(rows).collect()}
    assert {k: r.kept for k, r in judged.items()} == {1: True, 2: False, 3: False, 4: False, 5: False}
    assert judged[5].character_distance < 0.2  # only its words give the list away


def test_meeting_items_in_small_batches(spark):
    """Items with a bucket of their own, some of them twice, and every third also in one of two large buckets."""
    rows = [(k, [k, k, -1 - k % 2] if k % 3 == 0 else [k]) for k in range(1000)] * 2
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = meeting_items(spark.createDataFrame(rows, "item long, buckets array<long>")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r.bucket, r.item) for r in found) == sorted((-1 - k % 2, k) for k in range(0, 1000, 3))
    assert len({(r.bucket, r.hub) for r in found}) == 2


def test_many_texts_are_compared_as_single_ones():
    draw = random.Random(6)
    ones = ["".join(draw.choices("abcé漢 ", k=draw.randint(0, 150))) for _ in range(200)]
    others = []
    for one in ones:
        other = list(one)
        for _ in range(draw.randint(0, len(one) // 3)):
            other[draw.randrange(len(other))] = draw.choice(["", "a", "xy"])
        others.append("".join(other))
    expected = [edits(a, b) <= int(0.2 * max(len(a), len(b)) + 1e-9) for a, b in zip(ones, others)]
    assert 20 < sum(expected) < 180
    assert all_similar(ones, others, 0.8).tolist() == expected
