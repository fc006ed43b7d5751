"""Pack documents' token pieces into sequences of fixed capacity with as little waste as possible.

Only the lengths decide how pieces combine, and there are at most ``capacity``
different ones.  So Spark counts the pieces per length, a plan is made from
those counts, and every piece then finds its place by its rank among the
pieces of its length.

The plan fills gaps exactly where it can.  It opens a sequence with the
longest piece left, then looks for one, two or three available lengths whose
sum is exactly the gap.  The combination is repeated while its lengths last.
If nothing fills the gap exactly, the longest length that fits goes in (best
fit) and the search goes on with the smaller gap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.tokens import encoded_blocks, id_arrays, read_tokenizer
from crashlens.sources.storage import ensure_checkpoint_dir

#: Groups that share the ranking of one length, so that a common length is not ranked in one task.
RANK_GROUPS = 64


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token ids of every document in pieces of at most ``capacity``.

    Returns ``<id_col>, piece, start, length, ids``; ``ids`` are little-endian
    unsigned 32-bit integers and ``start`` counts the document's ids before the
    piece.  Only a document longer than ``capacity`` is cut; its first piece
    takes the remainder.  A null or empty text is one piece with ``end_id``.
    """

    tokenizer_json = read_tokenizer(tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, count in encoded_blocks(batches, tokenizer_json, end_id):
            pieces = -(-count // capacity)
            doc = np.repeat(np.arange(len(count)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = (count - (pieces - 1) * capacity)[doc]
            start = np.where(piece == 0, 0, head + (piece - 1) * capacity)
            length = np.where(piece == 0, head, capacity)
            columns = [doc_ids.take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length)]
            yield pa.RecordBatch.from_arrays([*columns, id_arrays(ids, length)], [id_col, "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids binary"
    )


def _combination(gap: int, left: np.ndarray) -> list[int]:
    """Available lengths, at most three, that add up to ``gap``; the longest first; else nothing."""
    if left[gap] > 0:
        return [gap]
    lengths = np.flatnonzero(left[:gap])[::-1]
    partner = gap - lengths
    pair = lengths[(left[partner] > (partner == lengths)) & (partner <= lengths)]
    if len(pair):
        return [int(pair[0]), gap - int(pair[0])]
    for longest in lengths[lengths * 3 >= gap]:
        rest = gap - longest
        second = lengths[(lengths <= longest) & (lengths * 2 >= rest) & (lengths < rest)]
        third = rest - second
        need = 1 + (third == longest).astype(int) + (third == second)
        fits = (left[third] >= need) & (left[second] >= 1 + (second == longest))
        if fits.any():
            chosen = int(second[np.argmax(fits)])
            return [int(longest), chosen, int(rest - chosen)]
    return []


def packing_plan(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length from 1 to ``capacity``.

    Each row is ``length, first rank, pieces, first sequence, offset``: pieces
    of that length with consecutive ranks go to consecutive sequences, all at
    the same offset.
    """
    left, used = np.array(counts, np.int64), np.zeros(capacity + 1, np.int64)
    plan, sequence = [], 0
    for longest in range(capacity, 0, -1):
        while left[longest] > 0:
            chosen, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap > 0:
                fill = _combination(gap, left)
                if not fill:
                    shorter = np.flatnonzero(left[: gap + 1])
                    fill = [int(shorter[-1])] if len(shorter) else []
                if not fill:
                    break
                for length in fill:
                    left[length] -= 1
                chosen += fill
                gap -= sum(fill)
            lengths, times = np.unique(chosen, return_counts=True)
            repeats = 1 + int((left[lengths] // times).min())
            left[lengths] -= times * (repeats - 1)
            offset = 0
            for length in chosen:
                plan.append((length, used[length], repeats, sequence, offset))
                used[length] += repeats
                offset += length
            sequence += repeats
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; sequences are gapless from offset 0.

    ``length_col`` must lie between 1 and ``capacity``.  Pieces are spread over
    groups by a hash of their columns and ranked within (length, group), so a
    length shared by most pieces is ranked in many tasks.  The driver handles
    one count per length and the plan made from them; both depend on
    ``capacity`` alone, not on the number of pieces.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    length, group = F.col(length_col), F.pmod(F.xxhash64(*pieces.columns), F.lit(RANK_GROUPS)).cast("int")
    keyed = pieces.withColumn("_group", group).checkpoint()
    groups = keyed.groupBy(length.alias("_length"), F.col("_group").alias("_g")).agg(F.count(F.lit(1)).alias("_pieces"))
    before = Window.partitionBy("_length").orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_base", F.coalesce(F.sum("_pieces").over(before), F.lit(0))).checkpoint()

    counts = np.zeros(capacity + 1, np.int64)
    for row in groups.groupBy("_length").agg(F.sum("_pieces").alias("n")).collect():
        counts[row["_length"]] = row["n"]
    plan = packing_plan(counts, capacity)

    # The plan is read by (length, rank): the last row that starts at or before it.
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = plan[:, 0] * (1 << 48) + plan[:, 1]
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rank = table["_rank"].to_numpy()
            row = np.searchsorted(starts, table[length_col].to_numpy().astype(np.int64) * (1 << 48) + rank, "right") - 1
            table = table.drop_columns(["_rank"])
            table = table.append_column("sequence_id", pa.array(plan[row, 3] + rank - plan[row, 1]))
            yield from table.append_column("offset", pa.array(plan[row, 4])).to_batches()

    within = Window.partitionBy("_length", "_g").orderBy("_order")
    ranked = (
        keyed.withColumn("_length", length)
        .withColumnRenamed("_group", "_g")
        .withColumn("_order", F.xxhash64(*pieces.columns))
        .withColumn("_local", F.row_number().over(within))
        .join(F.broadcast(groups.select("_length", "_g", "_base")), ["_length", "_g"])
        .select(*pieces.columns, (F.col("_base") + F.col("_local") - 1).alias("_rank"))
    )
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")
