"""Token ids of whole texts with a tokenizer file, encoding each distinct piece of text once.

Tokenizers first cut a text into short pieces and then merge within each.  A
piece therefore always gets the same ids, and natural text repeats most of its
pieces.  ``TokenEncoder`` cuts texts at places where the tokenizer cuts too,
looks the pieces up by hash, and has the tokenizer encode only unseen ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from crashlens.llm import text as T

#: Distinct pieces remembered by a Python worker, about 80 bytes each, before it starts anew.
REMEMBERED_PIECES = 500_000

_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_ASCII_INK = (np.arange(256) < 128) & (np.arange(256) > 32)
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_MARK = _ASCII_INK & ~np.array([chr(b).isalnum() for b in range(256)])


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where a new piece starts: each row, white space after ink, a mark after a letter.

    White space after a non-ASCII byte starts a piece only before ASCII ink,
    since that byte may itself end a wider white-space character.
    """
    starts = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        before, here = data[:-1], data[1:]
        after = np.append(data[2:], np.uint8(0))
        starts[1:-1] = _SPACE[here] & (_ASCII_INK[before] | ((before > 127) & _ASCII_INK[after]))
        starts[1:-1] |= _LETTER[before] & _MARK[here]
    starts[offsets[:-1]] = True
    return np.flatnonzero(starts[:-1])


class TokenEncoder:
    """Encodes rows of text as the tokenizer does without special tokens of its own.

    Fits tokenizers that never join ink with the white space after it or a
    letter with the mark after it, as byte-level and word-end BPE files do.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._added = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        # An open hash table of piece hashes; its entries point into the learnt ids.
        self._slots = np.zeros(4 * REMEMBERED_PIECES, np.uint64)
        self._entry = np.zeros(len(self._slots), np.int32)
        self._from = self._count = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Slot of each hash: where it is, or the free slot where it would go."""
        slot = (hashes % np.uint64(len(self._slots))).astype(np.int64)
        open_ = np.arange(len(hashes))
        while len(open_):
            held = self._slots[slot[open_]]
            open_ = open_[(held != hashes[open_]) & (held != 0)]
            slot[open_] = (slot[open_] + 1) % len(self._slots)
        return slot

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        encoded = self._tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        count = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(pieces))
        entry = np.arange(len(pieces)) + len(self._count)
        self._from = np.concatenate([self._from, np.cumsum(count) - count + len(self._ids)])
        self._count = np.concatenate([self._count, count])
        self._ids = np.concatenate([self._ids, np.array(encoded.ids, np.uint32)])
        while len(hashes):
            slot = self._find(hashes)
            self._slots[slot], self._entry[slot] = hashes, entry
            lost = self._slots[slot] != hashes  # another new piece took the same free slot
            hashes, entry = hashes[lost], entry[lost]

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """``piece_starts``, but the text of an added token stays in one piece."""
        start, raw = piece_starts(data, offsets), data.tobytes()
        for token in self._added:
            at = raw.find(token)
            while at >= 0:
                start = start[(start <= at) | (start >= at + len(token)) | np.isin(start, offsets)]
                at = raw.find(token, at + 1)
        return start

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after another, and how many each row has."""
        rows = len(offsets) - 1
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(rows, np.int64)
        start = self._starts(data, offsets)
        end = np.append(start[1:], len(data))
        hashes = np.maximum(T.range_hashes(data, start, end, T.CASED_BYTES), np.uint64(1))
        if len(self._count) > REMEMBERED_PIECES:
            self._forget()
        slot = self._find(hashes)
        new = np.flatnonzero(self._slots[slot] == 0)
        if len(new):
            unseen, first = np.unique(hashes[new], return_index=True)
            first, raw = new[first], data.tobytes()
            self._learn(unseen, [raw[a:b].decode() for a, b in zip(start[first].tolist(), end[first].tolist())])
            slot[new] = self._find(hashes[new])
        entry = self._entry[slot]
        count = self._count[entry]
        first = np.cumsum(count) - count
        ids = self._ids[np.repeat(self._from[entry] - first, count) + np.arange(count.sum())]
        row = np.searchsorted(offsets, start, "right") - 1
        return ids, np.bincount(row, weights=count, minlength=rows).astype(np.int64)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> TokenEncoder:
    return TokenEncoder(tokenizer_json)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(tokenizer_file: str) -> str:
    """Content of a tokenizer file; it travels with the tasks, so executors need no copy of the file."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def encoded_blocks(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Encode batches of (id, text) in blocks: the ids of documents, flat token ids, tokens per document.

    ``end_id`` closes every document; a null text counts as empty.
    """
    encoder = _encoder(tokenizer_json)
    for batch in batches:
        data, offsets = T.text_buffer(batch.column(1))
        for a, b in T.blocks(offsets):
            part = offsets[a : b + 1]
            ids, count = encoder.encode(data[part[0] : part[-1]], part - part[0])
            yield batch.column(0).slice(a, b - a), np.insert(ids, np.cumsum(count), end_id), count + 1


def id_arrays(ids: np.ndarray, count: np.ndarray) -> pa.Array:
    """A binary value for each run of ``count`` token ids: little-endian unsigned 32-bit integers."""
    ends = np.concatenate([[0], np.cumsum(count) * 4]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(count), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
