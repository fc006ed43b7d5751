"""Token ids, packing and token files: exact round trips on texts made up for the tests."""

from __future__ import annotations

import io
import os
import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from crashlens.llm import text as T
from crashlens.llm.packing import pack_pieces, packing_plan, token_pieces
from crashlens.llm.token_files import TokenFileWriter, read_token_file, read_token_files, write_token_files
from crashlens.llm.tokens import TokenEncoder, read_tokenizer, tokenizer_path

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
TEXTS = ["", " ", "a  b", "a\n  b\t\tc", "\xa0  b x", "é été à", "don't we'll x's", "a. b.\n\nC  \n d", "x<|endoftext|>y", "a\x1cb", "\U0001f600 1,000.5-3", None]


@needs_tokenizers
@pytest.mark.parametrize("name", FILES)
def test_same_ids_as_whole_texts(name):
    encoder = TokenEncoder(read_tokenizer(tokenizer_path(name)))
    draw = random.Random(3)
    texts = TEXTS + ["".join(draw.choices(" \n.,'aZé7<|>\xa0-", k=40)) for _ in range(500)]
    data, offsets = T.text_buffer(pa.array(texts))
    ids, count = encoder.encode(data, offsets)
    expected = [e.ids for e in encoder._tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [list(part) for part in np.split(ids, np.cumsum(count)[:-1])] == expected


def test_plan_places_every_piece_once():
    draw = np.random.default_rng(5)
    counts = np.bincount(np.minimum(draw.lognormal(3, 1, 3000).astype(int) + 1, 100), minlength=101)
    plan = packing_plan(counts, 100)
    filled, placed = {}, np.zeros(101, int)
    for length, rank, pieces, sequence, offset in plan:
        assert rank == placed[length]
        placed[length] += pieces
        for k in range(pieces):
            filled.setdefault(sequence + k, []).append((offset, length))
    assert (placed == counts).all()
    for parts in filled.values():
        ends = [0, *[o + n for o, n in sorted(parts)]]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 100
    assert len(filled) <= -(-int((counts * np.arange(101)).sum()) // 100) + 1


def test_packing_rows(spark):
    rows = [(k, 1 + k * k % 10, "x") for k in range(40)] + [(1, 2, None)] * 2
    packed = pack_pieces(spark.createDataFrame(rows, "doc_id long, length long, other string"), 10).collect()
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    assert len({p[:2] for p in places}) == len(rows)
    assert pack_pieces(spark.createDataFrame([], "doc_id long, length long"), 10).count() == 0


@needs_tokenizers
def test_pieces_and_files_round_trip(spark, fresh):
    texts = [*TEXTS, "many words " * 300]
    docs = spark.createDataFrame([(3 * k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    path = tokenizer_path(FILES[0])
    encoder = TokenEncoder(read_tokenizer(path))
    expected = {3 * k: encoder._tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for k, t in enumerate(texts)}
    pieces = {}
    for r in sorted(token_pieces(docs, path, 64).collect()):
        assert r.start == len(pieces.setdefault(r.doc_id, [])) and r.length <= 64
        pieces[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert pieces == expected
    folder = fresh("tokens")
    write_token_files(docs, folder, path, 0)
    start = 0
    for r in sorted(read_token_files(spark, folder).collect()):
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, expected[r.doc_id])
        start += r.n_tokens
    assert {r.doc_id for r in read_token_files(spark, folder, [3, 9, 10]).collect()} == {3, 9}


def test_damaged_frame_is_noticed():
    out = io.BytesIO()
    writer = TokenFileWriter(out, frame_tokens=4)
    writer.add(np.array([1, 2, 3]), np.arange(9), np.array([3, 5, 1]))
    writer.close()
    assert [d.tolist() for d, *_ in read_token_file(out, [3])] == [[3]]
    whole = bytearray(out.getvalue())
    whole[12] ^= 255
    with pytest.raises(Exception):
        list(read_token_file(io.BytesIO(bytes(whole))))
    with pytest.raises(ValueError):
        list(read_token_file(io.BytesIO(b"no token file")))


@needs_tokenizers
def test_packed_sequences_hold_their_tokens(spark):
    docs = spark.createDataFrame([(1, "a few words"), (2, "more words " * 3000), (3, None)], "doc_id long, text string")
    sequences = {}
    for row in corpus_pipeline.pack(spark, docs, "").collect():
        assert len(row.ids) == 4 * row.length
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        assert [offset for offset, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:k]) for k in range(len(places))]
