"""Links between similar items that share buckets, without pairing whole buckets.

Items that share a bucket may be similar.  At first each item is paired only
with one member of its bucket, the hub.  The links found so join most of a large
bucket into one group, and pairs within a group need no further look.

Where a bucket still holds several groups, its members outside the hub's group
meet all members of other groups.  Blocks of members are compared bit by bit
inside tasks, and only close pairs become rows.  At first each outside member is
paired with two of the members close enough, which joins most of what belongs
together; then every close pair that still lies between two groups is a
candidate.  So no link between two groups is lost, whatever the size of a bucket.
Items that come with a text are compared inside the tasks at this last step, as
many texts with a passage in common may be close and yet not similar.

Groups that are known are never solved again: links between items become links
between their groups, and only that small graph is joined up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.text import blocks, mix
from crashlens.operators.components import connected_components
from crashlens.operators.matching import join_spreading_hot_keys

#: Members of a bucket that are packed into one row, on average.
PACKED = 256
#: Pairs of members that are compared at once, and pairs of texts.
PAIRS = 1 << 17
COMPARED = 1 << 10
#: Entries that a task gathers before it looks for shared buckets among them.
WAITING = 1 << 20
_PAIR = "a long, b long, one long, other long, differ int"
#: Tells for two lists of texts which pairs are similar.
AllSimilar = Callable[[list[str], list[str]], Sequence[bool]]


def shared_buckets(entries: DataFrame) -> DataFrame:
    """Entries ``bucket, item`` of buckets with more than one item, with the bucket's ``size`` and ``hub``.

    Sizes are counted with partial sums before the shuffle, and a hot bucket's
    entries are dealt over several tasks, so one huge bucket does not land in one.
    """
    sizes = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("item").alias("hub")).filter("size > 1")
    return join_spreading_hot_keys(entries, sizes, "bucket")


def meeting_items(items: DataFrame) -> DataFrame:
    """Different entries ``bucket, item`` of buckets with several items, with the bucket's ``hub``, any of them.

    ``items`` lists the ``buckets`` of each ``item``.  Made for items that are mostly
    alone in their buckets: entries travel many to a row, and a task remembers one
    item of each of its buckets, 16 bytes, so a bucket may have any size.
    """
    tasks = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = 4 * tasks  # several to a task even out

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket = batch.column(1).flatten().to_numpy()
            item = np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy())
            part = (mix(bucket.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            first = np.flatnonzero(np.diff(part[order], prepend=-1))
            ends = pa.array(np.append(first, len(order)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(column[order])) for column in (bucket, item)]
            yield pa.RecordBatch.from_arrays([pa.array(part[order][first]), *lists], ["part", "buckets", "items"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, waiting, size = (np.zeros(0, np.int64), np.zeros(0, np.int64)), [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting.append(tuple(column.flatten().to_numpy() for column in batch.columns))
                size += len(waiting[-1][0])
                if size < max(WAITING, len(known[0])):
                    continue
            bucket, item = (np.concatenate(column) for column in zip(known, *waiting))
            order = np.argsort(bucket, kind="stable")  # a known item stays the first of its bucket
            bucket, item = bucket[order], item[order]
            new = np.ones(len(bucket), bool)
            new[1:] = bucket[1:] != bucket[:-1]
            first = np.maximum.accumulate(np.where(new, np.arange(len(bucket)), 0))
            other = np.flatnonzero(item != item[first])
            met = np.concatenate([other, np.unique(first[other])])
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (bucket[met], item[met], item[first[met]])], ["bucket", "item", "hub"])
            known, waiting, size = (bucket[new], item[new]), [], 0

    dealt = items.select("item", "buckets").mapInArrow(deal, "part int, buckets array<long>, items array<long>")
    found = dealt.repartition(tasks, "part").select("buckets", "items").mapInArrow(meet, "bucket long, item long, hub long")
    return found.dropDuplicates(["bucket", "item"])


def _close(those: pa.ListArray, others: pa.ListArray) -> Iterator[tuple[np.ndarray, ...]]:
    """Close members of each two blocks that are in different groups: row, place in either column's members, bits that differ.

    Most blocks are small, so the pairs of many rows are compared at once.
    """
    sides = []
    for column in (those, others):
        members, size = column.flatten(), column.value_lengths().to_numpy().astype(np.int64)
        bits = members.field("bits").flatten().to_numpy().view(np.uint64).reshape(len(members), -1)
        sides.append((size, np.cumsum(size) - size, bits, *(members.field(name).to_numpy() for name in ("group", "reach", "least", "full"))))
    (size, begin, bits, group, reach, least, full), (size_b, begin_b, bits_b, group_b, reach_b, least_b, full_b) = sides
    pairs = size * size_b
    ends = np.concatenate([[0], np.cumsum(pairs)])
    for first, last in blocks(ends, PAIRS):
        row = np.repeat(np.arange(first, last), pairs[first:last])
        a, b = np.divmod(np.arange(ends[first], ends[last]) - ends[row], size_b[row])
        a, b = a + begin[row], b + begin_b[row]
        alike = np.flatnonzero((group[a] != group_b[b]) & (least[a] <= full_b[b]) & (least_b[b] <= full[a]))
        row, a, b = row[alike], a[alike], b[alike]
        differ = np.zeros(len(row), np.int32)
        for word, word_b in zip(bits.T, bits_b.T):
            differ += np.bitwise_count(word[a] ^ word_b[b])
        near = np.flatnonzero(differ <= reach[a] + reach_b[b])
        yield row[near], a[near], b[near], differ[near]


def _close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a, b, one, other, differ`` of close items in different groups, for each pair of blocks."""
    for batch in batches:
        (item, group), (item_b, group_b) = ([column.flatten().field(name).to_numpy() for name in ("item", "group")] for column in batch.columns[:2])
        for _, a, b, differ in _close(*batch.columns[:2]):
            columns = [item[a], item_b[b], group[a], group_b[b], differ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "one", "other", "differ"])


def _closest_and_least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each item's close pairs in some pairs of blocks, the closest and the one with the least other item."""
    for pairs in _close_pairs(batches):
        item, other, differ = (pairs.column(k).to_numpy() for k in (0, 1, 4))
        chosen = []
        for order in (np.lexsort((other, differ, item)), np.lexsort((other, item))):
            chosen.append(order[np.diff(item[order], prepend=~item[order[:1]]) != 0])
        yield pairs.take(pa.array(np.concatenate(chosen)))


def _close_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each ``item`` of some pairs of blocks that is in any close pair."""
    for pairs in _close_pairs(batches):
        yield pa.RecordBatch.from_arrays([pa.array(np.union1d(pairs.column(0).to_numpy(), pairs.column(1).to_numpy()))], ["item"])


def _split_members(shared: DataFrame, groups: DataFrame, traits: DataFrame) -> DataFrame:
    """Entries of the buckets that hold several groups, with their traits and the hub's group, ``main``."""
    members = shared.select("bucket", "item", "hub").join(groups, "item").checkpoint()
    main = F.max(F.when(F.col("item") == F.col("hub"), F.col("group"))).alias("main")
    split = members.groupBy("bucket").agg(main, F.count(F.lit(1)).alias("size"), F.min("group").alias("low"), F.max("group").alias("high"))
    split = split.filter("low < high").select("bucket", "main", "size")
    return join_spreading_hot_keys(members, split, "bucket").join(traits, "item").checkpoint()


def _paired_blocks(several: DataFrame, *more: str) -> DataFrame:
    """Blocks of members outside their bucket's main group with all blocks of the bucket: ``those, others, bucket``.

    A bucket's blocks are dealt over about the square root of their number of
    parts, and the blocks of outside members are repeated once per part.
    """
    tasks, number = int(several.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.ceil(F.col("size") / PACKED)
    several = several.withColumns({"block": F.pmod(F.xxhash64("item"), number), "parts": F.ceil(F.sqrt(number))})
    block = F.collect_list(F.struct("item", "group", "bits", "reach", "least", "full", *more))
    packed = several.groupBy("bucket", "block", F.pmod("block", "parts").alias("part")).agg(block.alias("others"))
    outside = several.filter(F.col("group") != F.col("main")).groupBy("bucket", "block", "parts").agg(block.alias("those"))
    outside = outside.select("bucket", "those", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    # Few rows may take long to compare, so they are dealt over all tasks.
    outside, packed = (side.repartition(tasks, "bucket", "part") for side in (outside, packed))
    return outside.join(packed, ["bucket", "part"]).select("those", "others", "bucket")


def _closest_between_groups(several: DataFrame) -> DataFrame:
    """Items outside the group of their bucket's hub, each with the closest and the least close member of another group.

    Returns ``a, b`` with their groups ``one, other``.
    """
    found = _paired_blocks(several).select("those", "others").mapInArrow(_closest_and_least, _PAIR)
    pair = F.struct("b", "one", "other")
    best = found.groupBy("a").agg(F.min_by(pair, F.struct("differ", "b")).alias("closest"), F.min(pair).alias("least"))
    return _ordered(best.select("a", F.explode(F.array("closest", "least")).alias("pair")).select("a", "pair.*"))


def _ordered(found: DataFrame) -> DataFrame:
    ordered = F.col("a") < F.col("b")
    a, b, one, other = (F.when(ordered, F.col(c)).otherwise(F.col(d)).alias(c) for c, d in ("ab", "ba", ("one", "other"), ("other", "one")))
    return found.select(a, b, one, other).distinct()


def _links_in_blocks(all_similar: AllSimilar) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares the texts of close members of two blocks; gives links ``one, other`` that join all groups with similar members.

    A pair with several buckets in common is compared in the least of them only.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            those, others = (column.flatten() for column in batch.columns[:2])
            (item, group, text, held), (item_b, group_b, text_b, held_b) = (
                [members.field(name).to_pylist() for name in ("item", "group", "text", "buckets")] for members in (those, others)
            )
            held, held_b, outside = list(map(set, held)), list(map(set, held_b)), others.field("outside").to_pylist()
            bucket, joined, found = batch.column(2).to_pylist(), {}, []

            def name(one: int) -> int:
                while one in joined:
                    one = joined[one]
                return one

            for row, a, b, differ in _close(*batch.columns[:2]):
                nearest = np.argsort(differ, kind="stable")
                # Two outside members meet twice, once from either side.
                pairs = [
                    (i, j)
                    for k, i, j in zip(row[nearest].tolist(), a[nearest].tolist(), b[nearest].tolist())
                    if not (outside[j] and item_b[j] < item[i]) and min(held[i] & held_b[j]) == bucket[k]
                ]
                for at in range(0, len(pairs), COMPARED):
                    apart = [(i, j) for i, j in pairs[at : at + COMPARED] if name(group[i]) != name(group_b[j])]
                    for (i, j), alike in zip(apart, all_similar([text[i] for i, _ in apart], [text_b[j] for _, j in apart])):
                        one, other = name(group[i]), name(group_b[j])
                        if alike and one != other:
                            joined[one] = other
                            found.append((group[i], group_b[j]))
            ends = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["one", "other"])

    return link


def _links_by_text(several: DataFrame, texts_of: Callable[[DataFrame], DataFrame], all_similar: AllSimilar) -> DataFrame:
    """Groups ``one, other`` with similar members, whose texts are compared where the members meet."""
    wanted = _paired_blocks(several).select("those", "others").mapInArrow(_close_items, "item long").distinct().checkpoint()
    held = several.join(texts_of(wanted), "item").withColumn("outside", ~F.col("group").eqNullSafe(F.col("main"))).checkpoint()
    # Texts take long to compare and much memory, so their blocks are smaller, above all those of long texts.
    load = F.greatest(F.count(F.lit(1)) * 4, F.sum(F.octet_length("text")) / 1024).alias("size")
    sizes = held.groupBy("bucket").agg(load)
    buckets = held.groupBy("item").agg(F.collect_set("bucket").alias("buckets"))
    held = join_spreading_hot_keys(held.drop("size"), sizes, "bucket").join(buckets, "item").checkpoint()
    return _paired_blocks(held, "text", "buckets", "outside").mapInArrow(_links_in_blocks(all_similar), "one long, other long")


def star_pairs(shared: DataFrame) -> DataFrame:
    """Each item with the hub of its buckets: ``a, b``."""
    return shared.filter("item != hub").select(F.col("item").alias("a"), F.col("hub").alias("b")).distinct()


def link_items(
    shared: DataFrame,
    stars: DataFrame,
    traits: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    texts_of: Callable[[DataFrame], DataFrame] | None = None,
    similar: Callable[[str, str], bool] | None = None,
    all_similar: AllSimilar | None = None,
) -> DataFrame:
    """Groups ``item, group`` of all items in ``shared``, joined by confirmed links.

    ``shared`` holds the buckets with several items, stored, as ``shared_buckets``
    or ``meeting_items`` finds them, and ``stars`` the pairs ``a, b`` of items and hubs that may be links.
    ``traits`` has ``item, bits, reach`` for every item: an array of
    64-bit words, and a number; similar items differ in at most as many bits as
    their reaches add up to.  It may also have their size, ``full``, and the
    ``least`` size of an item that is similar to them.  ``confirm`` takes candidate
    pairs ``a, b`` with their groups ``one, other`` and returns the groups of those
    that are links.  If ``texts_of`` finds the ``item, text`` of a table of items, the
    last candidates, which may be very many, are not listed: ``similar`` compares
    their texts, or ``all_similar`` two lists of them at once.
    """
    if "full" not in traits.columns:
        traits = traits.withColumns({"least": F.lit(0), "full": F.lit(0)})
    links = confirm(stars.select("*", F.col("a").alias("one"), F.col("b").alias("other")).checkpoint())
    groups = _regrouped(shared.select("item", F.col("item").alias("group")).distinct(), links)
    between = _closest_between_groups(_split_members(shared, groups, traits)).checkpoint()
    if between.isEmpty():
        return groups
    groups = _regrouped(groups, confirm(between))
    several = _split_members(shared, groups, traits)
    if texts_of is not None:
        all_similar = all_similar or (lambda those, others: list(map(similar, those, others)))
        return _regrouped(groups, _links_by_text(several, texts_of, all_similar).checkpoint())
    between = _ordered(_paired_blocks(several).select("those", "others").mapInArrow(_close_pairs, _PAIR)).checkpoint()
    return groups if between.isEmpty() else _regrouped(groups, confirm(between))


def _regrouped(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after joining those that ``links`` connect."""
    names = connected_components(links, "one", "other").select(F.col("node").alias("group"), F.col("component").alias("_new"))
    joined = join_spreading_hot_keys(groups, names, "group", "left")
    return joined.select("item", F.coalesce("_new", "group").alias("group")).checkpoint()
