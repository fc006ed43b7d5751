"""Find the strongest phrases (collocations) of each language by best-first growth.

A phrase scores by how often its words stand together, compared with the two
parts of its weakest cut.  Phrases grow word by word from counted parts.  No
phrase is commoner than its first words, which bounds the score of everything
that can still grow from them; the same holds for its last words.  So only parts
whose bound reaches a threshold grow.  The threshold is the score of the best
``BATCH`` word pairs of a language.  All phrases at or above it are then known
exactly.  If fewer than wanted are left of them, the threshold sinks and the
frontier grows, until the last wanted score and all ties with it are settled.

Texts are read once per phrase length.  Every task counts its own phrases before
they are shuffled, as 64-bit hashes; the words of the winners are read at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm import text as T
from crashlens.llm.bitmap import build_bitmap, may_hold
from crashlens.operators.matching import join_spreading_hot_keys
from crashlens.sources.storage import ensure_checkpoint_dir

LONGEST = 4
#: Word pairs of a language whose scores set the first threshold, per phrase wanted.
BATCH = 2
#: Bytes of text whose phrases are counted at once.
BLOCK_BYTES = 1 << 20

_ENDS = b".,;:!?\n\x0b\x0c\r"
_WORDS = T.byte_table(b" \t" + _ENDS)
_IS_END = np.zeros(256, np.int64)
_IS_END[list(_ENDS)] = 1


class _Phrases:
    """Keys of all phrases of some texts, by their number of words and the number of their first word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lang: np.ndarray, longest: int):
        self.data, self.words = data, T.find_words(data, offsets, _WORDS)
        self.lang = lang[self.words.row]
        # Rows and punctuation marks both end a piece; no phrase passes an end.
        piece = self.words._replace(row=self.words.row + np.cumsum(_IS_END[data])[self.words.start])
        self.first, self.keys = {}, {}
        for size in range(1, longest + 1):
            hashes, first = T.ngrams(piece, size)
            self.first[size], self.keys[size] = first, np.zeros(len(self.lang), np.uint64)
            self.keys[size][first] = T.mix(hashes ^ self.lang[first])

    def text(self, first: int, size: int) -> str:
        spans = zip(self.words.start[first : first + size], self.words.end[first : first + size])
        return b" ".join(self.data[a:b].tobytes().lower() for a, b in spans).decode()


def _read(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[_Phrases]:
    for batch in batches:
        lang = batch.column(0).to_numpy().view(np.uint64)
        data, offsets = T.text_buffer(batch.column(1))
        for a, b in T.blocks(offsets, BLOCK_BYTES):
            yield _Phrases(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], lang[a:b], longest)


def _counted(texts: DataFrame, size: int, least: int, parts: DataFrame | None = None, both: bool = False) -> DataFrame:
    """``key, a`` of phrases of ``size`` words with at least ``least`` occurrences, and the keys ``l1, r1, l2, ...`` of their cuts.

    Of phrases with several words, only those count whose first words or last
    words (with ``both``, and) are among ``parts`` (``key``), and perhaps a few others.
    Single words come with their ``lang``.
    """
    bitmap = build_bitmap(parts, "key") if parts is not None else None
    names = ["lang"] if size == 1 else [f"{side}{k}" for k in range(1, size) for side in "lr"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _read(batches, size):
            first = found.first[size]
            if bitmap is not None:
                begin, end = (may_hold(bitmap, found.keys[size - 1][first + k]) for k in (0, 1))
                first = first[begin & end if both else begin | end]
            keys, at, times = np.unique(found.keys[size][first], return_index=True, return_counts=True)
            at = first[at]
            cuts = [c for k in range(1, size) for c in (found.keys[k][at], found.keys[size - k][at + k])] or [found.lang[at]]
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in (keys, times, *cuts)], ["key", "a", *names])

    rows = texts.mapInArrow(count, ", ".join(f"{name} long" for name in ("key", "a", *names)))
    return rows.groupBy("key").agg(F.sum("a").alias("a"), *[F.first(name).alias(name) for name in names]).filter(F.col("a") >= least)


def _ratio(a: Column, total: Column) -> Column:
    """``floor(2000000 a / total)``; the product may exceed 64 bits."""
    return F.call_function("div", a.cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)"), total.cast("decimal(21,0)"))


def _scored(phrases: DataFrame, size: int, counts: DataFrame) -> DataFrame:
    """``key, lang, size, a, l, r, score, bound, head, tail`` of phrases whose parts are all in ``counts`` (``key, lang, a``).

    ``bound`` is the best score that a longer phrase can have which begins or
    ends with this one.  ``head`` and ``tail`` are the phrases without the last and the first word.
    """
    cuts = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(side == "l").alias("left"), F.col(f"{side}{k}").alias("part")) for k in range(1, size) for side in "lr"])
    parts = phrases.select("key", "a", F.col(f"l{size - 1}").alias("head"), F.col("r1").alias("tail"), F.explode(cuts).alias("cut"))
    parts = parts.select("key", "a", "head", "tail", "cut.*")
    known = join_spreading_hot_keys(parts, counts.select(F.col("key").alias("part"), "lang", F.col("a").alias("n")), "part")

    def part(left: bool) -> Column:
        return F.max(F.when(F.col("left") == left, F.col("n")))

    cut = known.groupBy("key", "a", "head", "tail", "k").agg(part(True).alias("l"), part(False).alias("r"), F.first("lang").alias("lang"))
    score = _ratio(F.col("a"), F.col("l") + F.col("r"))
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    ends = F.least(F.max(F.when(F.col("k") == 1, F.col("l"))), F.max(F.when(F.col("k") == size - 1, F.col("r"))))
    whole = cut.filter("l is not null and r is not null").groupBy("key", "a", "head", "tail")
    best = whole.agg(weakest.alias("cut"), ends.alias("ends"), F.first("lang").alias("lang"), F.count(F.lit(1)).alias("cuts")).filter(F.col("cuts") == size - 1)
    return best.select("key", "lang", F.lit(size).alias("size"), "a", "cut.l", "cut.r", "cut.score", _ratio(F.col("a"), F.col("ends") + F.col("a")).alias("bound"), "head", "tail")


def _thresholds(pairs: DataFrame, wanted: int) -> DataFrame:
    """``lang, least``: the score that the best ``wanted`` word pairs of each language reach; 0 if it has fewer."""
    per_score = pairs.groupBy("lang", "score").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    reached = per_score.withColumn("upto", upto).groupBy("lang")
    return reached.agg(F.coalesce(F.max(F.when(F.col("upto") >= wanted, F.col("score"))), F.lit(0)).alias("least"))


def _not_covered(phrases: DataFrame, longer: DataFrame, cover_percent: int) -> DataFrame:
    """``phrases`` that no longer phrase by one word contains nearly as often."""
    around = longer.select(F.explode(F.array("head", "tail")).alias("key"), F.col("a").alias("_a"))
    most = around.groupBy("key").agg(F.max("_a").alias("_a"))
    wide = [F.col(c).cast("decimal(20,0)") for c in ("_a", "a")]
    covered = F.coalesce(wide[0] * 100 >= wide[1] * cover_percent, F.lit(False))
    return phrases.join(most, "key", "left").filter(~covered).drop("_a")


def mine_phrases(
    docs: DataFrame, wanted: int = 2000, least: int = 30, cover_percent: int = 80, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``wanted`` best phrases of two to four words per language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are separated by spaces and tabs, and A-Z count as a-z; no phrase passes
    a punctuation mark or the end of a line.  A phrase has ``a`` occurrences, at
    least ``least``.  Cutting it in two gives parts with ``l`` and ``r`` occurrences
    and a score of ``floor(2000000 a / (l + r))``; its lowest-scoring cut counts.
    Phrases are left out if a longer phrase that contains them has at least
    ``cover_percent`` of their occurrences.  ``n`` is the language's number of words.
    A null language counts as ``und``, and a null text as empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(F.xxhash64(lang).alias("lang"), F.col(text_col).alias("text"))
    words = _counted(texts, 1, 1).checkpoint()
    common = words.filter(F.col("a") >= least).select("key", "lang", "a")
    pairs = _scored(_counted(texts, 2, least, common, both=True), 2, common).checkpoint()
    batch = BATCH * wanted
    while True:
        lowest = _thresholds(pairs, batch).checkpoint()

        def growing(phrases: DataFrame) -> DataFrame:
            return phrases.join(F.broadcast(lowest), "lang").filter("bound >= least").select("key")

        counts = common.unionByName(pairs.select("key", "lang", "a"))
        threes = _scored(_counted(texts, 3, least, growing(pairs)), 3, counts).checkpoint()
        counts = counts.unionByName(threes.select("key", "lang", "a"))
        fours = _counted(texts, 4, least, growing(threes)).checkpoint()
        scored = _scored(fours, 4, counts)
        longest = fours.select(F.col("l3").alias("head"), F.col("r1").alias("tail"), "a")
        left = _not_covered(pairs, threes, cover_percent).unionByName(_not_covered(threes, longest, cover_percent)).unionByName(scored)
        left = left.join(F.broadcast(lowest), "lang").filter("score >= least").checkpoint()
        settled = left.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
        if lowest.join(settled, "lang", "left").filter((F.col("least") > 0) & (F.coalesce("n", F.lit(0)) < wanted)).isEmpty():
            break
        batch *= 8

    order = [F.desc("score"), F.desc("a")]
    best = left.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("place") <= wanted).checkpoint()
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    names = docs.select(lang.alias("name"), F.xxhash64(lang).alias("lang")).distinct()
    worded = best.join(_worded(texts, best), "key").join(totals, "lang").join(names, "lang")
    rank = F.row_number().over(Window.partitionBy("name").orderBy(*order, "phrase")).cast("long")
    ranked = worded.select(F.col("name").alias("lang"), rank.alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
    return ranked.filter(F.col("rank") <= wanted)


def _worded(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key, phrase``: the words of the ``wanted`` phrases."""
    bitmap = build_bitmap(wanted, "key")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _read(batches, LONGEST):
            for size in range(2, LONGEST + 1):
                first = found.first[size]
                keys, at = np.unique(found.keys[size][first], return_index=True)
                held = may_hold(bitmap, keys)
                phrases = [found.text(first[k], size) for k in at[held]]
                yield pa.RecordBatch.from_arrays([pa.array(keys[held].view(np.int64)), pa.array(phrases, pa.string())], ["key", "phrase"])

    return texts.mapInArrow(read, "key long, phrase string").join(F.broadcast(wanted.select("key")), "key").groupBy("key").agg(F.min("phrase").alias("phrase"))
