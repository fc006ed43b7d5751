"""Remove repeated and nearly repeated lines across documents, keeping one occurrence of each.

Lines are compared without case, punctuation and white space, and with every
digit as 0, so dates and counters do not hide a repetition.  Lines that then
still differ a little are cut into parts, by the pigeonhole principle: a few
changed words leave some part as it was, and each part is a bucket to meet in.
A line of many words has its runs of neighbouring words as parts and picks those
with the least hashes, so similar lines pick alike.  A line of few words has no
long run beside a changed word; its parts are the whole line without any one or
two of its words.
Each line's different words vote on a 256-bit SimHash.  Together with the lines'
lengths it tells nearly all unrelated lines with a phrase in common apart without
their texts.  Pairs are confirmed by edit similarity and joined into groups.  Of every group only the first line
stays, by document id and then by position.

Lines of one or two words, such as headings, repeat for good reasons and stay.
Only where they repeat together with a repeated longer line next to them do they go
with it, so a copied block leaves no fragments.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm import text as T
from crashlens.llm.bitmap import build_bitmap, may_hold
from crashlens.llm.candidates import link_items, meeting_items, star_pairs
from crashlens.operators.matching import join_spreading_hot_keys
from crashlens.sources.storage import ensure_checkpoint_dir

#: Words from which on a line is compared on its own.
MIN_WORDS = 3
#: Words up to which a line's parts are the whole line without one or two words (without one, below ``TWO_LEFT_OUT``).
FEW_WORDS = 12
TWO_LEFT_OUT = 6
#: Letters of a run of words, and the letters below which a line picks such runs.
RUN_LETTERS = {12: 128, 24: np.inf}
#: Runs of each length that a line picks.
RUNS = 6
#: 64-bit words of a SimHash, and bits that each of two lines may add to their difference, if it has few words and if
#: it has many.  Unrelated lines differ in 120 bits on average, similar ones in about 30, and in 60 if they are short.
SIMHASH_WORDS = 4
REACH = (40, 36)
#: Letters from which on texts are compared one pair at a time, and pairs below which all are.
LONG_TEXT = 4096
FEW_TEXTS = 12
#: Letters of a passage that two texts are split at.
SHARED = 10

#: Every byte value as eight bytes, one for each of its bits.
_BIT_BYTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()

#: Factors of a line's words by their distance from its end, and the one that moves a word a place nearer to it.
_PLACES = np.array([pow(T.MULTIPLIER, k, 1 << 64) for k in range(FEW_WORDS)], np.uint64)
_BACK = np.uint64(pow(T.MULTIPLIER, -1, 1 << 64))

_DIGIT_FREE = T.PLAIN_WORDS._replace(value=T.PLAIN_WORDS.value.copy())
_DIGIT_FREE.value[list(b"123456789")] = T.PLAIN_WORDS.value[ord("0")]
#: Every byte as it is compared: in lower case, digits as 0, and a space for what is not in a word.
_PLAIN_BYTES = bytes(ord("0") if chr(b).isdigit() and b < 128 else ord(chr(b).lower()) if b < 128 else b for b in range(256))
_PLAIN_BYTES = bytes(b if T.PLAIN_WORDS.inside[k] else ord(" ") for k, b in enumerate(_PLAIN_BYTES))


def line_offsets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where lines begin (and the end of the data), and the row of each line.  An empty row has one line."""
    breaks = np.flatnonzero(data == 10) + 1
    rows = np.arange(len(offsets) - 1)
    row = np.concatenate([rows, np.searchsorted(offsets, breaks - 1, "right") - 1])
    begin = np.concatenate([offsets[:-1], breaks])
    order = np.lexsort((begin, row))
    return np.append(begin[order], len(data)), row[order]


def line_hashes(data: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, T.Words]:
    """Hash of each line's words in order, number of words, and the words themselves."""
    words = T.find_words(data, lines, _DIGIT_FREE)
    count = T.word_counts(words, len(lines) - 1)
    place = np.arange(len(words.row), dtype=np.uint64) - np.repeat((np.cumsum(count) - count).astype(np.uint64), count)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(T.mix(words.hash + place * np.uint64(T.MULTIPLIER)), dtype=np.uint64)])
    ends = np.cumsum(count)
    return T.mix(sums[ends] - sums[ends - count]), count, words


def simhashes(words: T.Words, wanted: np.ndarray) -> np.ndarray:
    """A row of ``SIMHASH_WORDS`` 64-bit words for each wanted line (a mask); each of its different words has one vote.

    With a vote per occurrence, the commonest words of a language would make all its long lines alike.
    """
    chosen = wanted[words.row]
    hashes, row = words.hash[chosen], words.row[chosen]
    if not len(row):
        return np.zeros((0, SIMHASH_WORDS), np.uint64)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    hashes, row = hashes[new], row[new]
    first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    size = np.diff(np.append(first, len(row)))
    # One byte counts the votes on one bit, for at most 255 votes at a time.
    pieces = -(-size // 255)
    at = np.cumsum(pieces) - pieces
    begin = np.repeat(first - 255 * at, pieces) + 255 * np.arange(pieces.sum())
    found = []
    for k in range(SIMHASH_WORDS):
        spread = T.mix(hashes + np.uint64(k))
        counts = np.add.reduceat(_BIT_BYTES[spread.view(np.uint8).reshape(-1, 8)], begin, axis=0)
        votes = np.add.reduceat(counts.view(np.uint8), at, axis=0, dtype=np.int32)
        found.append(np.packbits(2 * votes > size[:, None], axis=1).view(np.uint64).ravel())
    return np.stack(found, axis=1)


def plain_lengths(data: np.ndarray, words: T.Words, count: np.ndarray) -> np.ndarray:
    """Characters of each line's words, with one space between them."""
    characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    letters = np.bincount(words.row, characters[words.end] - characters[words.start], len(count))
    return letters.astype(np.int64) + np.maximum(count - 1, 0)


def shortened(words: T.Words, count: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the wanted lines of few words, whole and without one or two words, and the line of each hash."""
    begin = np.cumsum(count) - count
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for size in range(1, FEW_WORDS + 1):
        lines = np.flatnonzero(wanted & (count == size))
        if not len(lines):
            continue
        # A line's hash is a polynomial of its words; those before a word that is left out move on by one place.
        table = T.mix(words.hash[begin[lines] + np.arange(size)[:, None]])
        ends = [np.zeros((size + 1, len(lines)), np.uint64)]
        for k in range(size):
            ends[0][k + 1] = ends[0][k] + table[k] * _PLACES[size - 1 - k]
        ends += [ends[0] * _BACK, ends[0] * _BACK * _BACK]
        for left_out in range(min(size, 3 if size >= TWO_LEFT_OUT else 2)):
            for gone in combinations(range(size), left_out):
                total, first = np.zeros(len(lines), np.uint64), 0
                for k, end in enumerate((*gone, size)):
                    if end > first:
                        total += ends[left_out - k][end] - ends[left_out - k][first]
                    first = end + 1
                hashes.append(total)
                rows.append(lines)
    return T.mix(np.concatenate(hashes)), np.concatenate(rows)


def least_hashes(row: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``RUNS`` least different hashes of each row, with their rows."""
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    row, found = row[new], found[new]
    picked = np.arange(len(row)) - np.searchsorted(row, row) < RUNS
    return row[picked], found[picked]


def line_parts(words: T.Words, count: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of the wanted lines (a mask), by line, and how many each of these has; some may be listed twice."""
    lines, many = len(count), wanted & (count > FEW_WORDS)
    letters = np.concatenate([[0], np.cumsum(words.end - words.start)])
    of_line = np.bincount(words.row, words.end - words.start, lines)
    hashes, rows = map(list, zip(shortened(words, count, wanted)))
    for least, below in RUN_LETTERS.items():
        first = np.flatnonzero((many & (of_line < below))[words.row])
        end = np.searchsorted(letters, letters[first] + least)
        whole = end < len(letters)
        first, end = first[whole], end[whole]
        whole = words.row[end - 1] == words.row[first]
        row, found = words.row[first[whole]], T.run_hashes(words.hash, first[whole], end[whole]) + np.uint64(least)
        # The least hashes of a long line are nearly always among the small ones; lines where they are not are sorted whole.
        small = found < (2.0**64 * np.minimum(3 * RUNS / np.maximum(np.bincount(row, minlength=lines), 4 * RUNS), 0.75))[row]
        some_row, some = least_hashes(row[small], found[small])
        enough = np.bincount(some_row, minlength=lines) == RUNS
        sure, rest = enough[some_row], ~enough[row]
        rest_row, others = least_hashes(row[rest], found[rest])
        hashes += [some[sure], others]
        rows += [some_row[sure], rest_row]
    found, row = np.concatenate(hashes), np.concatenate(rows)
    return found[np.argsort(row, kind="stable")], np.bincount(row, minlength=lines)[wanted]


def short_neighbours(hashes: np.ndarray, count: np.ndarray, row: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Short lines with the nearest long line before and after them in their row: ``long line, short line, stretch``.

    Sorted by long line.  ``stretch`` is a hash of all lines from the long line to
    the short one, without the long line itself.  Lines without words do not
    change the stretch of others.
    """
    at, worded = np.arange(len(row)), count > 0
    upto = np.cumsum(worded)
    found = []
    for side in (0, 1):
        if side:
            anchor = np.minimum.accumulate(np.where(long, at, len(row))[::-1])[::-1]
            word = np.minimum.accumulate(np.where(worded, at, len(row))[::-1])[::-1]
        else:
            anchor, word = (np.maximum.accumulate(np.where(mask, at, -1)) for mask in (long, worded))
        short = np.flatnonzero(~long & (anchor >= 0) & (anchor < len(row)))
        short = short[row[anchor[short]] == row[short]]
        by = anchor[short]
        first, end = (upto[short] - worded[short], upto[by] - 1) if side else (upto[by], upto[short])
        blank = np.abs(short - word[short]).astype(np.uint64)
        stretch = T.mix(T.run_hashes(hashes[worded], first, end) + blank * np.uint64(2 * T.MULTIPLIER % 2**64) + np.uint64(side))
        found.append((by, short, stretch))
    by, short, stretch = (np.concatenate(part) for part in zip(*found))
    order = np.argsort(by, kind="stable")
    return by[order], short[order], stretch[order]


def _worded_lines(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """``id, text_hash, line, hash, parts, beside`` of every line with at least ``min_words`` words.

    ``beside`` lists the short lines next to it, as ``line, stretch``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = T.text_buffer(batch.column(2))
            for a, b in T.blocks(offsets):
                part, within = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                lines, row = line_offsets(part, within)
                hashes, count, words = line_hashes(part, lines)
                number = np.arange(len(row)) - np.searchsorted(row, row)
                worded = count >= min_words
                by, short, stretch = short_neighbours(hashes, count, row, worded)
                beside = pa.StructArray.from_arrays(
                    [pa.array(number[short].astype(np.int32)), pa.array(stretch.view(np.int64))], ["line", "stretch"]
                )
                ends = pa.array(np.append(np.searchsorted(by, np.arange(len(row))), len(by)).astype(np.int32))
                parts, picked = line_parts(words, count, worded)
                part_ends = pa.array(np.concatenate([[0], np.cumsum(picked)]).astype(np.int32))
                keep = np.flatnonzero(worded)
                at = pa.array(row[keep] + a)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(at),
                        batch.column(1).take(at),
                        pa.array(number[keep].astype(np.int32)),
                        pa.array(hashes[keep].view(np.int64)),
                        pa.ListArray.from_arrays(part_ends, pa.array(parts.view(np.int64))),
                        pa.ListArray.from_arrays(ends, beside).take(pa.array(keep)),
                    ],
                    ["id", "text_hash", "line", "hash", "parts", "beside"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(id_col, F.xxhash64(text_col).alias("text_hash"), text_col)
    return keyed.mapInArrow(
        cut, f"id {kind}, text_hash long, line int, hash long, parts array<long>, beside array<struct<line: int, stretch: long>>"
    )


def _traits(docs: DataFrame, wanted: DataFrame, text_col: str) -> DataFrame:
    """``item, bits, reach, full, text`` of each line hash in ``wanted`` (``item``): its SimHash, length and the text that is compared."""
    bitmap = build_bitmap(wanted, "item")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = T.text_buffer(batch.column(0))
            for a, b in T.blocks(offsets):
                part = data[offsets[a] : offsets[b]]
                lines, _ = line_offsets(part, offsets[a : b + 1] - offsets[a])
                hashes, count, words = line_hashes(part, lines)
                likely = may_hold(bitmap, hashes) & (count > 0)
                keep = np.flatnonzero(likely)
                bits = simhashes(words, likely).ravel()
                texts = [b" ".join(part[lines[k] : lines[k + 1]].tobytes().translate(_PLAIN_BYTES).split()).decode() for k in keep]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[keep].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(keep) + 1, dtype=np.int32) * SIMHASH_WORDS), pa.array(bits.view(np.int64))),
                        pa.array(np.where(count[keep] > FEW_WORDS, *REACH[::-1]).astype(np.int32)),
                        pa.array(plain_lengths(part, words, count)[keep].astype(np.int32)),
                        pa.array(texts, pa.string()),
                    ],
                    ["item", "bits", "reach", "full", "text"],
                )

    found = docs.select(text_col).mapInArrow(pick, "item long, bits array<long>, reach int, full int, text string")
    return found.join(wanted, "item", "left_semi").dropDuplicates(["item"]).withColumn("text", F.lower("text"))


def _equal_start(a: str, b: str) -> int:
    """How many characters the beginnings of two texts have in common."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def within_edits(a: str, b: str, limit: int) -> bool:
    """Whether at most ``limit`` characters must be inserted, deleted or replaced to turn ``a`` into ``b``.

    One column of the distance table is held as the bits of two numbers, up and
    down steps, so a column costs a few operations whatever its height.
    """
    start = _equal_start(a, b)
    a, b = a[start:][::-1], b[start:][::-1]
    start = _equal_start(a, b)
    a, b = sorted((a[start:], b[start:]), key=len)
    if len(b) - len(a) > limit or not a:
        return len(b) <= limit
    places = {}
    for k, letter in enumerate(b):
        places[letter] = places.get(letter, 0) | 1 << k
    full, last, distance = (1 << len(b)) - 1, len(b) - 1, len(b)
    up, down = full, 0
    for left, letter in zip(range(len(a) - 1, -1, -1), a):
        same = places.get(letter, 0) | down
        diagonal = ((up + (same & up)) ^ up | same) & full
        right_up, right_down = down | full & ~(up | diagonal), up & diagonal
        distance += (right_up >> last) - (right_down >> last)
        if distance - left > limit:
            return False
        right_up = right_up << 1 & full | 1
        up, down = right_down << 1 & full | full & ~(right_up | diagonal), right_up & diagonal
    return distance <= limit


def _different_parts(a: str, b: str) -> tuple[str, str]:
    """Two texts without the beginning and the end that they have in common."""
    start = _equal_start(a, b)
    a, b = a[start:][::-1], b[start:][::-1]
    start = _equal_start(a, b)
    return a[start:][::-1], b[start:][::-1]


def enough_edits(a: str, b: str) -> int:
    """A number of edits that surely turns ``a`` into ``b``, often close to the least: texts are split at passages they share."""
    a, b = _different_parts(a, b)
    for place in (2, 1, 3) if min(len(a), len(b)) > 2 * SHARED else ():
        at = len(a) * place // 4
        found = b.find(a[at : at + SHARED], max(0, at - len(a) // 4), at + len(a) // 4 + SHARED)
        if found >= 0:
            return enough_edits(a[:at], b[:found]) + enough_edits(a[at:], b[found:])
    return max(len(a), len(b))


def _edits_of_many(ones: list[str], others: list[str]) -> np.ndarray:
    """Edit distance of each two texts, none of them empty.

    As in ``within_edits``, a column is held as bits, but 64 to a block.  Each step
    moves every block of every pair on by one column; a block is one column behind
    the block above, whose last step it needs.
    """
    height, width = (np.array(list(map(len, texts))) for texts in (ones, others))
    high = -(-height // 64)
    top = np.cumsum(high) - high
    letters = np.frombuffer("".join(ones + others).encode("utf-32-le"), np.uint32)
    known = np.zeros(letters.max() + 1, np.int64)
    known[letters] = 1
    known = np.cumsum(known)  # 0 is left for places before a text
    kinds, letters = known[-1] + 1, known[letters]
    pattern, text = letters[: height.sum()], letters[height.sum() :]
    place = np.arange(len(pattern)) - np.repeat(np.cumsum(height) - height, height)
    places = np.zeros(high.sum() * kinds, np.uint64)
    np.add.at(places, (np.repeat(top, height) + place // 64) * kinds + pattern, np.uint64(1) << (place % 64).astype(np.uint64))

    begin = np.cumsum(high + width) - width
    padded = np.zeros((high + width).sum(), np.int64)
    padded[np.arange(len(text)) + np.repeat(begin - (np.cumsum(width) - width), width)] = text
    depth = np.arange(high.sum()) - np.repeat(top, high)
    at, row = np.repeat(begin, high) - depth, np.arange(high.sum()) * kinds
    bottom, last, one = top + high - 1, ((height - 1) % 64).astype(np.uint64), np.uint64(1)
    up, down = np.full(high.sum(), ~np.uint64(0)), np.zeros(high.sum(), np.uint64)
    more, less = np.zeros((2, high.sum() + 1), np.uint64)
    distance = height.copy()
    for step in range((width + high).max() - 1):
        more[top], less[top] = 1, 0
        same = places[row + padded[np.minimum(at + step, len(padded) - 1)]]
        either = same | down
        same |= less[:-1]
        diagonal = (((same & up) + up) ^ up) | same
        right_up, right_down = down | ~(diagonal | up), up & diagonal
        change = (right_up[bottom] >> last & one).astype(np.int64) - (right_down[bottom] >> last & one).astype(np.int64)
        distance += np.where(step < width + high - 1, change, 0)
        shifted_up, shifted_down = right_up << one | more[:-1], right_down << one | less[:-1]
        more[1:], less[1:] = right_up >> np.uint64(63), right_down >> np.uint64(63)
        up, down = shifted_down | ~(either | shifted_up), shifted_up & either
    return distance


def all_similar(ones: list[str], others: list[str], similarity: float) -> np.ndarray:
    """For each two texts, whether their edit similarity is at least ``similarity``."""
    limits = [int((1 - similarity) * max(len(a), len(b)) + 1e-9) for a, b in zip(ones, others)]
    alike, left = np.zeros(len(ones), bool), []
    for k, (a, b, limit) in enumerate(zip(ones, others, limits)):
        b, a = sorted(_different_parts(a, b), key=len)
        if len(a) - len(b) > limit or enough_edits(a, b) <= limit:
            alike[k] = len(a) - len(b) <= limit
        elif len(a) > LONG_TEXT:
            alike[k] = within_edits(a, b, limit)
        else:
            left.append((len(a), k, a, b))
    left.sort()
    while left:
        many = max(1, LONG_TEXT * 64 // left[-1][0])
        left, some = left[:-many], left[-many:]
        _, at, those, these = map(list, zip(*some))
        if len(some) < FEW_TEXTS:
            alike[at] = [within_edits(a, b, limits[k]) for k, a, b in zip(at, those, these)]
        else:
            alike[at] = _edits_of_many(those, these) <= np.array(limits)[at]
    return alike


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Groups ``one, other`` of the pairs of items whose texts are nearly the same."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = all_similar(batch.column(2).to_pylist(), batch.column(3).to_pylist(), similarity)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["one", "other"]).filter(pa.array(close))

    def text(name: str) -> DataFrame:
        return texts.select(F.col("item").alias(name), F.col("text").alias(f"text_{name}"))

    both = join_spreading_hot_keys(pairs, text("b"), "b").join(text("a"), "a")
    # Spread by pair: long lines take longest, and equal ends would bring them together.
    spread = both.select("one", "other", "text_a", "text_b").repartition("one", "other")
    return spread.mapInArrow(confirm, "one long, other long")


def link_lines(docs: DataFrame, lines: DataFrame, similarity: float, text_col: str = "text") -> DataFrame:
    """Groups ``item, group`` of the hashes of different lines (``hash, parts``) that are nearly the same."""
    # Most lines are alone in all their buckets; only the others need a SimHash and a text.
    shared = meeting_items(lines.select(F.col("hash").alias("item"), F.col("parts").alias("buckets"))).checkpoint()
    # Each character more or less is an edit.
    least = F.ceil(F.col("full") * F.lit(similarity) - F.lit(1e-6)).cast("int")
    items = _traits(docs, shared.select("item").distinct().checkpoint(), text_col).withColumn("least", least).checkpoint()
    traits, texts = items.drop("text"), items.select("item", "text")

    def side(name: str) -> DataFrame:
        return traits.select(F.col("item").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("bits", "reach", "least", "full")])

    stars = join_spreading_hot_keys(star_pairs(shared).join(side("a"), "a"), side("b"), "b")
    differ = " + ".join(f"bit_count(bits_a[{k}] ^ bits_b[{k}])" for k in range(SIMHASH_WORDS))
    near = stars.filter(f"least_a <= full_b and least_b <= full_a and {differ} <= reach_a + reach_b").select("a", "b")
    return link_items(
        shared,
        near,
        traits,
        lambda found: _confirmed(found, texts, similarity),
        lambda wanted: texts.join(wanted, "item", "left_semi"),
        all_similar=lambda ones, others: all_similar(ones, others, similarity),
    )


def drop_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with every group of repeated lines reduced to its first, and the number of ``dropped_lines``.

    A line with fewer than ``min_words`` words goes only as part of a repeated
    block: the same lines also lie earlier between it and a repeated longer line.

    Rows that are equal in id and text count as one document.  A null text stays
    null; a document whose lines all occur earlier gets an empty text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    T.use_small_batches(docs.sparkSession)
    lines, place = _worded_lines(docs, id_col, text_col, min_words).checkpoint(), F.struct("id", "text_hash", "line")
    groups = link_lines(docs, lines, similarity, text_col).withColumnRenamed("item", "hash")
    distinct = lines.groupBy("hash").agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("first"))
    grouped = distinct.join(groups, "hash", "left").filter("times > 1 or group is not null").withColumn("group", F.coalesce("group", "hash")).checkpoint()
    kept = grouped.groupBy("group").agg(F.min("first").alias("kept"), F.sum("times").alias("all")).filter(F.col("all") > 1)
    repeated = join_spreading_hot_keys(grouped.select("group", "hash"), kept.select("group", "kept"), "group").checkpoint()
    found = join_spreading_hot_keys(lines.drop("parts"), repeated, "hash").checkpoint()
    beside = found.select("id", "text_hash", "group", F.explode("beside").alias("_short")).select(
        "id", "text_hash", F.col("_short.line").alias("line"), F.xxhash64("group", "_short.stretch").alias("block")
    )
    blocks = beside.groupBy("block").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("times")).filter("times > 1").drop("times")
    surplus = (
        found.select("id", "text_hash", "line", "kept")
        .unionByName(join_spreading_hot_keys(beside, blocks, "block").select("id", "text_hash", "line", "kept"))
        .filter(~place.eqNullSafe(F.col("kept")))
    )
    per_doc = surplus.groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.collect_set("line").alias("_drop"))

    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_hash"))
    left = F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains("_drop", i))
    text = F.when(F.col("_drop").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    return docs.join(per_doc, same, "left").select(
        *[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != "dropped_lines"],
        F.coalesce(F.size("_drop"), F.lit(0)).alias("dropped_lines"),
    )
