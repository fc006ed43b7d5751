"""Mix documents of several sources so that each source has its share of the words.

A source's target is its share by weight, but at most ``most_copies`` times its
own words; what it cannot take is shared out among the others.  A document's
expected number of copies follows from its source's target.  Its whole copies
are certain.  The remaining words are drawn by Pareto order sampling: documents
are ranked by the random odds of their draw divided by their odds of inclusion,
and the first ones are taken until the target is reached.  One more document
then fills most of the gap that whole documents leave.

Running sums over a source are split by ranges of the order, so no task holds a
source's documents, whatever its share of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.matching import join_spreading_hot_keys
from crashlens.sources.storage import ensure_checkpoint_dir

#: Ranges that a source's order is cut into.
RANGES = 1 << 14
WORD = r"[^\x20\x09-\x0D]+"


def share_out(parts: DataFrame, goal: Column, limit: Column, weight: Column, name: str, by: Sequence[str] = ()) -> DataFrame:
    """``parts`` with a column ``name``: ``goal`` shared out by ``weight``, but at most ``limit`` for each part.

    What is above a part's limit is shared out among the others.  With ``by``,
    each group has a goal of its own, the same in all its rows.
    """
    parts = parts.withColumns({"_goal": goal, "_limit": limit, "_weight": weight})
    whole = Window.partitionBy(*by)
    # The parts that reach their limit first come first; each is tested as if all before it were at theirs.
    before = whole.orderBy(F.try_divide("_limit", "_weight").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rest_goal = F.col("_goal") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    rest_weight = F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    parts = parts.withColumn("_full", F.col("_limit") * rest_weight < rest_goal * F.col("_weight"))
    full = F.sum(F.when(F.col("_full"), F.col("_limit")).otherwise(0.0)).over(whole)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(whole)
    shared = F.coalesce(F.try_divide((F.col("_goal") - full) * F.col("_weight"), open_weight), F.lit(0.0))
    found = F.when(F.col("_full"), F.col("_limit")).otherwise(F.least(shared, "_limit"))
    return parts.withColumn(name, found).drop("_goal", "_limit", "_weight", "_full")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: int) -> DataFrame:
    """``sizes`` (``source, source_size``, a row per source) with each source's ``target`` number of words.

    Sources take the ``weights`` in turn, by name, null last.  All targets add up
    to ``share`` times all words, unless every source is at its limit.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    goal = F.sum("source_size").over(Window.partitionBy()) * float(share)
    return share_out(sizes.withColumn("_turn", weight), goal, F.col("source_size") * float(most_copies), F.col("_turn"), "target").drop("_turn")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.0,
    most_copies: int = 2,
    weight_col: str | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document row: ``<id_col>, size, source_size, target, copies, taken``.

    Sizes are numbers of words between white space; a null text has none.
    ``target`` is that of the document's source, and ``taken`` is ``copies`` times
    ``size``.  A document's expected number of copies is in proportion to its
    ``weight_col`` (a positive number, rounded to about one percent; anything else
    counts as 1), up to ``most_copies``.  The same rows and ``seed`` give the same mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 11) + 0.5) / float(1 << 53)
    weight = F.lit(0)
    if weight_col:  # in steps of one percent, so that a source has few different weights
        given = F.col(weight_col).cast("double")
        weight = F.when(given > 0, F.round(F.log(given) * 100).cast("int")).otherwise(0)
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("key"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        weight.alias("weight"),
        draw.alias("draw"),
    ).checkpoint()
    classes = sized.groupBy("key", "source", "weight").agg(F.sum("size").alias("words")).checkpoint()
    sizes = classes.groupBy("key", "source").agg(F.sum("words").alias("source_size"))
    targets = classes.join(source_targets(sizes, weights, share, most_copies).drop("source"), "key").drop("source")
    weighed = F.exp(F.col("weight") / 100) * F.col("words")
    targets = share_out(targets, F.col("target"), F.col("words") * float(most_copies), weighed, "class_target", by=["key"])
    expected = F.coalesce(F.try_divide("class_target", F.col("words").cast("double")), F.lit(0.0))
    placed = join_spreading_hot_keys(sized.drop("source"), targets.withColumn("expected", expected).drop("words", "class_target"), ["key", "weight"])
    placed = placed.withColumn("whole", F.floor("expected"))
    chance = F.col("expected") - F.col("whole")
    order = F.col("draw") / (1 - F.col("draw")) * (1 - chance) / chance
    placed = placed.withColumn("order", F.when(chance > 0, order)).withColumn("range", F.floor(F.col("order") / (1 + F.col("order")) * RANGES)).checkpoint()

    by_source = Window.partitionBy("key")
    earlier = by_source.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    drawn = F.when(F.col("range").isNotNull(), F.col("words"))
    ranges = (
        placed.groupBy("key", "range", "target")
        .agg(F.sum("size").alias("words"), F.sum(F.col("size") * F.col("whole")).alias("certain"))
        .withColumns({"before": F.coalesce(F.sum(drawn).over(earlier), F.lit(0)), "quota": F.col("target") - F.sum("certain").over(by_source)})
        .select("key", "range", "before", "quota")
    )
    within = Window.partitionBy("key", "range").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.join(ranges, ["key", "range"], "left").withColumn(
        "upto", F.when(F.col("range").isNotNull(), F.col("before") + F.sum("size").over(within))
    ).checkpoint()
    drawn = F.coalesce(F.col("upto") <= F.col("quota"), F.lit(False))

    gaps = ranked.filter("upto is not null").groupBy("key").agg(
        (F.first("quota") - F.coalesce(F.max(F.when(drawn, F.col("upto"))), F.lit(0))).alias("gap")
    )
    left = join_spreading_hot_keys(ranked.filter("upto > quota").select("key", "size", "upto"), gaps, "key").filter("size < 2 * gap")
    last = left.groupBy("key").agg(F.min_by("upto", F.struct(F.abs(F.col("size") - F.col("gap")), "upto")).alias("upto"))
    copies = F.col("whole") + F.when(drawn | F.col("_last"), 1).otherwise(0)
    return ranked.join(last.withColumn("_last", F.lit(True)), ["key", "upto"], "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
