"""Token files: documents' token ids in independently compressed, checksummed zstandard frames.

One file holds a range of documents in ascending id order.  Its layout follows
the public zstandard seekable format, so any zstandard tool can decompress it:

- data frames, each with the token ids (little-endian unsigned 32-bit) of whole
  documents, about ``FRAME_TOKENS`` in all;
- a skippable frame with one entry per document: its id and number of tokens;
- the seek table, itself a skippable frame: compressed size, decompressed size
  and checksum (low half of XXH64 over the decompressed bytes) of every frame.

A reader fetches the tail, finds the frames that hold the wanted documents and
decompresses only those.  A folder of token files also holds a ``files`` table
with each file's first and last document and the number of tokens before it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tokens import encoded_blocks, id_arrays, read_tokenizer

#: Tokens after which a frame is closed; a longer document fills a frame alone.
FRAME_TOKENS = 1 << 16

_INDEX_MAGIC, _TABLE_MAGIC, _SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("doc_id", "<i8"), ("tokens", "<i8")])
_FRAME = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _skippable(magic: int, body: bytes) -> bytes:
    return np.array([magic, len(body)], "<u4").tobytes() + body


class TokenFileWriter:
    """Writes one token file to a binary stream; ``add`` documents in order, then ``close``."""

    def __init__(self, out, frame_tokens: int = FRAME_TOKENS):
        self._out, self._frame_tokens = out, frame_tokens
        self._compress = zstandard.ZstdCompressor(level=3).compress
        self._waiting: list[np.ndarray] = []
        self._held = 0
        self._frames: list[tuple[int, int, int]] = []
        self._entries: list[np.ndarray] = []

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, count: np.ndarray) -> None:
        """Append documents given as flat token ids and the number of tokens of each."""
        entries = np.empty(len(count), _ENTRY)
        entries["doc_id"], entries["tokens"] = doc_ids, count
        self._entries.append(entries)
        ends = np.cumsum(count)
        done = 0
        while done < len(ids):
            # The frame takes documents up to the one with which it is full.
            full = np.searchsorted(ends, done + self._frame_tokens - self._held)
            cut = int(ends[min(full, len(ends) - 1)])
            self._waiting.append(ids[done:cut])
            self._held += cut - done
            done = cut
            if self._held >= self._frame_tokens:
                self._flush()

    def _flush(self) -> None:
        if self._held:
            data = np.concatenate(self._waiting).astype("<u4").tobytes()
            packed = self._compress(data)
            self._out.write(packed)
            self._frames.append((len(packed), len(data), _checksum(data)))
            self._waiting, self._held = [], 0

    def close(self) -> np.ndarray:
        """Finish the last frame, write index and seek table, and return the documents' entries."""
        self._flush()
        entries = np.concatenate(self._entries) if self._entries else np.empty(0, _ENTRY)
        index = _skippable(_INDEX_MAGIC, entries.tobytes())
        self._out.write(index)
        frames = np.array([*self._frames, (len(index), 0, _checksum(b""))], _FRAME)
        footer = np.array([len(frames)], "<u4").tobytes() + b"\x80" + np.array([_SEEKABLE_MAGIC], "<u4").tobytes()
        self._out.write(_skippable(_TABLE_MAGIC, frames.tobytes() + footer))
        return entries


def read_token_file(source, wanted: Iterable[int] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Read documents from a seekable binary stream, frame by frame.

    Yields ids of documents, tokens before each in the file, tokens of each and
    their flat token ids.  With ``wanted``, only frames that hold one of these
    documents are read and only those documents are returned.  A damaged frame
    or a stream that is no token file raises ``ValueError``.
    """
    source.seek(0, 2)
    size = source.tell()
    source.seek(max(0, size - 9))
    footer = source.read(9)
    if len(footer) < 9 or int.from_bytes(footer[5:], "little") != _SEEKABLE_MAGIC:
        raise ValueError("not a token file: it has no seek table")
    table = 12 * int.from_bytes(footer[:4], "little")
    source.seek(size - 9 - table)
    frames = np.frombuffer(source.read(table), _FRAME).astype([(n, np.int64) for n in _FRAME.names])
    at = np.concatenate([[0], np.cumsum(frames["packed"])])
    source.seek(int(at[-2]) + 8)
    entries = np.frombuffer(source.read(int(frames["packed"][-1]) - 8), _ENTRY)
    starts = np.cumsum(entries["tokens"]) - entries["tokens"]
    first_token = np.concatenate([[0], np.cumsum(frames["size"][:-1]) // 4])
    frame_of = np.searchsorted(first_token, starts, "right") - 1
    keep = np.ones(len(entries), bool) if wanted is None else np.isin(entries["doc_id"], np.array(list(wanted), np.int64))
    for frame in np.unique(frame_of[keep]):
        source.seek(int(at[frame]))
        data = zstandard.ZstdDecompressor().decompress(source.read(int(frames["packed"][frame])))
        if _checksum(data) != frames["checksum"][frame]:
            raise ValueError(f"damaged token file: frame {frame} does not match its checksum")
        ids = np.frombuffer(data, "<u4")
        docs = np.flatnonzero(keep & (frame_of == frame))
        count, begin = entries["tokens"][docs], starts[docs] - first_token[frame]
        if len(docs) < (frame_of == frame).sum():
            ids = np.concatenate([ids[a : a + n] for a, n in zip(begin, count)])
        yield entries["doc_id"][docs], starts[docs], count, ids


def _filesystem(folder: str) -> tuple[pafs.FileSystem, str]:
    """pyarrow's file system for a folder; Spark also writes local ones as ``file:/path``."""
    return pafs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every document, close it with ``end_id`` and store all in ``folder`` in ascending id order.

    ``folder`` must be new and reachable from all executors (a shared mount, or
    a URI that pyarrow knows such as ``hdfs://`` or ``s3://``).  A null or empty
    text holds ``end_id`` alone; rows without an id are an error.  A task writes
    its file under a name of its own and renames it when complete, so a retried
    task leaves one whole file.  Returns the ``files`` table: one row per file
    with ``file, documents, tokens, first_doc, last_doc, start``.
    """
    spark, tokenizer_json = docs.sparkSession, read_tokenizer(tokenizer_file)
    schema = "file string, documents long, tokens long, first_doc long, last_doc long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _filesystem(folder)
        fs.create_dir(path)
        name = f"tokens-{TaskContext.get().partitionId():06d}.zst"
        part = f"{path}/.{name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(part) as out:
            writer = TokenFileWriter(out)
            for doc_ids, ids, count in encoded_blocks(batches, tokenizer_json, end_id):
                if doc_ids.null_count:
                    raise ValueError("documents without an id cannot be stored")
                writer.add(doc_ids.to_numpy(), ids, count)
            entries = writer.close()
        if not len(entries):
            fs.delete_file(part)
            return
        fs.move(part, f"{path}/{name}")
        row = [name, len(entries), entries["tokens"].sum(), entries["doc_id"][0], entries["doc_id"][-1]]
        names = ["file", "documents", "tokens", "first_doc", "last_doc"]
        yield pa.RecordBatch.from_arrays([pa.array([v if v is name else int(v)]) for v in row], names)

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), text_col).repartitionByRange("id")
    written = ordered.sortWithinPartitions("id").mapInArrow(write, schema).collect()  # one row per file
    start, rows = 0, []
    for row in sorted(written, key=lambda r: r["file"]):
        rows.append((*row, start))
        start += row["tokens"]
    files = spark.createDataFrame(rows, f"{schema}, start long")
    files.coalesce(1).write.parquet(f"{folder}/files")
    return files


def read_token_files(spark: SparkSession, folder: str, wanted: list[int] | None = None) -> DataFrame:
    """Documents stored by ``write_token_files``: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the tokens of all documents before it in the folder.  With
    ``wanted``, only files and frames holding these documents are read.
    """
    files = spark.read.parquet(f"{folder}/files")
    if wanted is not None:
        within = F.exists(F.array(*[F.lit(int(d)) for d in wanted]), lambda d: d.between(F.col("first_doc"), F.col("last_doc")))
        files = files.filter(within)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _filesystem(folder)
        for batch in batches:
            for name, base in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                with fs.open_input_file(f"{path}/{name}") as source:
                    for doc_ids, start, count, ids in read_token_file(source, wanted):
                        columns = [pa.array(doc_ids), pa.array(start + base), pa.array(count), id_arrays(ids, count)]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    tasks = max(1, files.count())
    return files.select("file", "start").repartition(tasks).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )
