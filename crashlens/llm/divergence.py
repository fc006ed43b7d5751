"""Rule-based quality filter: how far a text's make-up is from ordinary prose.

Two histograms describe a text: its characters by class, and its words by the
commonest words of each known language.  Each is compared with references by
Jensen-Shannon distance (0: equal, 1: disjoint).  Prose of any listed language
lies near its reference; tables, symbol noise, shouting and word lists do not.
Counts over few words are noise, so short texts are not judged by distance.

All work is done by built-in Spark expressions, one row at a time: no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space as the word rules define it: space, tab to carriage return.
SPACE = "[ \\t-\\r]"

#: Characters by class; white space is one more class, and small and accented letters another.
CHARACTER_CLASSES = {
    "capital": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": "0123456789",
    "mark": ".,;:!?'\"()-",
    "symbol": "#*$%&|<>@^~=+_/\\{}[]`",
}
#: Shares of these classes in ordinary prose, in the same order, then white space and letters.
PROSE_CHARACTERS = [0.03, 0.005, 0.03, 0.0005, 0.155, 0.7795]

#: Common words of each language with their rough share of running text.
COMMON_WORDS = {
    "en": {"the": 0.06, "of": 0.03, "and": 0.03, "to": 0.03, "in": 0.02},
    "de": {"der": 0.035, "die": 0.035, "und": 0.03, "in": 0.02, "den": 0.015},
    "fr": {"de": 0.05, "la": 0.03, "le": 0.025, "et": 0.025, "les": 0.02},
    "es": {"de": 0.06, "la": 0.035, "que": 0.03, "el": 0.03, "en": 0.03},
}


def _distance(shares: list[Column], reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2) of two distributions over the same bins."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / ((p + q) / 2))).otherwise(0.0)

    terms = [part(p, F.lit(q)) + part(F.lit(q), p) for p, q in zip(shares, reference)]
    return F.sqrt(F.greatest(reduce(lambda a, b: a + b, terms) / 2, F.lit(0.0)))


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _equals(word: str):
    return lambda x: x == word


def _neighbours(array: Column, combine) -> Column:
    """``combine`` applied to every element and the one after it."""
    pairs = F.greatest(F.size(array) - 1, F.lit(0))
    return F.zip_with(F.slice(array, F.lit(1), pairs), F.slice(array, F.lit(2), pairs), combine)


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and distances of every text.

    ``<id_col>, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    character_distance, word_distance``.  Words are runs without white space.
    ``n_repeat_words`` counts the words lying in a three-word window that
    occurs more than once in the text.  A null or blank text has counts of 0 and
    null distances.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    listed = sorted({w for common in COMMON_WORDS.values() for w in common})
    split = docs.select(
        F.col(id_col),
        F.array_remove(F.split(text, f"{SPACE}+"), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]")).alias("_lines"),
        F.length(text).alias("_length"),
        F.length(F.regexp_replace(text, f"{SPACE}+", "")).alias("_ink"),
        F.regexp_replace(text, "[^!-`{-~]+", "").alias("_rare"),  # all but white space, small and accented letters
    )
    # Columns read more than once are computed one step at a time, so that no lambda repeats their work.
    hashed = split.select(
        "*",
        F.size("_words").cast("long").alias("_n"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hash"),
        F.transform(
            F.filter("_words", lambda w: w.isin(listed + [w.capitalize() for w in listed])), lambda w: F.lower(w)
        ).alias("_common"),
        *[_count_of(F.col("_rare"), chars).alias(f"_{name}") for name, chars in CHARACTER_CLASSES.items()],
    )
    bits = F.ceil(F.log2(F.col("_n") + 2))
    pairs = hashed.select(
        "*",
        _neighbours(F.col("_hash"), lambda a, b: F.xxhash64(a, b)).alias("_pairs"),
        (F.pow(F.lit(2.0), bits).cast("long") - 1).alias("_mask"),
        *[(F.size(F.filter("_common", _equals(w))) / F.greatest("_n", F.lit(1))).alias(f"_w_{w}") for w in listed],
    )
    windows = pairs.withColumn("_windows", _neighbours(F.col("_pairs"), lambda a, b: F.xxhash64(a, b)))
    # The low bits of each window's hash give way to its position: one sort of plain numbers
    # then brings equal windows together and keeps their places.
    mask = F.col("_mask")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = windows.withColumn("_windows", F.when(repeats, F.col("_windows"))).withColumn(
        "_placed", F.sort_array(F.transform("_windows", lambda h, i: h.bitwiseOR(mask) - mask + i))
    ).withColumn(
        "_same",
        _neighbours(
            F.col("_placed"),
            lambda a, b: F.when(
                a.bitwiseOR(mask) == b.bitwiseOR(mask), F.array(a.bitwiseAND(mask), b.bitwiseAND(mask))
            ),
        ),
    )
    placed = placed.withColumn("_at", F.sort_array(F.array_distinct(F.flatten(F.array_compact("_same")))))
    steps = F.aggregate(_neighbours(F.col("_at"), lambda a, b: F.least(b - a, F.lit(3))), F.lit(3).cast("long"), lambda s, x: s + x)

    classes = [F.col(f"_{name}") for name in CHARACTER_CLASSES] + [F.col("_length") - F.col("_ink")]
    letters = F.col("_length") - reduce(lambda a, b: a + b, classes)
    characters = [count / F.greatest("_length", F.lit(1)) for count in [*classes, letters]]
    by_language = []
    for common in COMMON_WORDS.values():
        shares = [F.col(f"_w_{w}") for w in common]
        other = F.greatest(F.lit(1.0) - reduce(lambda a, b: a + b, shares), F.lit(0.0))
        by_language.append(_distance([*shares, other], [*common.values(), 1 - sum(common.values())]))
    return placed.select(
        id_col,
        F.col("_n").alias("n_words"),
        F.col("_ink").cast("long").alias("word_chars"),
        _count_of(F.col("_rare"), "#*$%&|<>").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_at") > 0, steps).otherwise(0).alias("n_repeat_words"),
        F.when(F.col("_n") > 0, _distance(characters, PROSE_CHARACTERS)).alias("character_distance"),
        F.when(F.col("_n") > 0, F.least(*by_language)).alias("word_distance"),
    )


def judge_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeated: float = 0.5,
    judged_words: int = 100,
    max_character_distance: float = 0.2,
    max_word_distance: float = 0.2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``text_measures`` with verdicts ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``min_words`` words or more
    than a ``max_repeated`` share of words in repeated windows.  From
    ``judged_words`` words on, it must also be within both distances.  A text
    without any listed common word has a word distance of 0.267.
    """
    base = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    near = (F.col("character_distance") <= max_character_distance) & (F.col("word_distance") <= max_word_distance)
    measured = text_measures(docs, id_col, text_col).withColumn("base_failed", base)
    return measured.withColumn("kept", ~F.col("base_failed") & ((F.col("n_words") < judged_words) | near))
