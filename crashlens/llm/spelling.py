"""Group spelling variants of words by permuterm rotations.

A word gets an end mark, and the mark and letters are rotated in every way.  If
one letter of a word is replaced, the rotation that ends with this letter keeps
all the rest as its prefix; if it is deleted, that prefix is a whole rotation of
the shorter word.  So words that differ by one letter meet in a group of equal
prefixes, however many letters the alphabet has.  A group holds at most one word
per letter and one shorter word, so scanning it is cheap.  Neighbours are
counted and compared inside the group; pairs never become rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.sources.storage import ensure_checkpoint_dir

#: ASCII letters and the accented ones of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]+"
END = "$"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, word`` for every run of letters; A-Z become a-z.  A null text has none."""
    folded = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(id_col, F.explode(F.regexp_extract_all(folded, F.lit(LETTERS), F.lit(0))).alias("word"))


def _neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, nearest`` of ``words`` (``word, n``) that have a neighbour; ``nearest`` is the commonest one, ``less, word``."""
    # ``doubled``: the letter before is the same, so leaving out that one gives the same word; one of them is enough.
    rotated = """
        transform(sequence(0, length(word)), i -> struct(concat(substr(word, i + 1), '{end}', left(word, i)) as rest, true as whole, false as doubled)),
        transform(sequence(0, length(word) - 1), i -> struct(concat(substr(word, i + 2), '{end}', left(word, i)) as rest, false as whole,
                                                             i > 0 and substr(word, i, 1) = substr(word, i + 1, 1) as doubled))
    """.format(end=END)
    rotations = words.select("word", "n", F.explode(F.expr(f"concat({rotated})")).alias("r")).select("r.*", "word", "n")
    member = F.struct("word", (-F.col("n")).alias("less"), "whole", "doubled")
    groups = rotations.groupBy("rest").agg(F.collect_list(member).alias("members")).filter("size(members) > 1")
    near = """filter(members, x -> x.word != m.word and case when m.whole then not x.doubled when x.whole then not m.doubled else true end)"""
    met = groups.select("members", F.explode("members").alias("m")).select(F.col("m.word").alias("word"), F.expr(near).alias("near"))
    best = F.array_min(F.transform("near", lambda x: F.struct(x["less"].alias("less"), x["word"].alias("word"))))
    return met.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(best).alias("nearest")).filter("n_near > 0")


def _followed(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that the steps ``word`` to ``form`` lead to.  Each turn doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_root"))
        joined = roots.join(further, "root", "left").select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved"))
        joined = joined.checkpoint()
        roots = joined.drop("moved")
        if joined.filter("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """One row per word of ``words`` (column ``word``, a row per occurrence): ``word, form, root, n, n_near, form_n``.

    Words are kept from ``least_length`` letters and ``least_count`` occurrences
    (``n``) on.  ``n_near`` counts the words that differ by one inserted, deleted
    or replaced letter.  The commonest of them, the first in order on a tie, is the
    word's ``form`` if it is at least ``times`` as common; otherwise the form is
    null.  ``root`` is the last form reached from form to form, or the word itself.
    """
    ensure_checkpoint_dir(words.sparkSession)
    kept = words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count).checkpoint()
    counted = kept.join(_neighbours(kept), "word", "left")
    common = -F.col("nearest.less") >= times * F.col("n")
    formed = counted.select(
        "word",
        F.when(common, F.col("nearest.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("nearest.less")).alias("form_n"),
    ).checkpoint()
    roots = _followed(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
