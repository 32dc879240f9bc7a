"""Token ids of a corpus in binary files that give single documents back fast.

A file holds one independent zstandard frame per document, so a reader
decompresses only the documents it wants::

    frame 0 .. frame n-1    token ids, little-endian, each frame with a checksum
    skippable frame         item size of an id (uint32), then n document ids (int64)
    skippable frame         seek table: n x (compressed size, size, checksum), uint32
                            each, then n (uint32), a descriptor byte, a magic number

The seek table follows the public "seekable format" of zstandard; its checksum
is the low half of the XXH64 of the uncompressed frame.  Any zstandard tool
decompresses a whole file, as it skips the skippable frames.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text_batches import bounded, texts_of
from tidewater.llm.word_tokens import TextEncoder

SKIPPABLE, SEEK_SKIPPABLE, SEEK_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
MANIFEST = "part int, path string, n_docs long, n_tokens long"
NO_ID = -(1 << 63)  # stands for a null document id in a file


class TokenFileWriter:
    """Writes documents one after another to a binary stream."""

    def __init__(self, stream, item_size: int):
        import zstandard

        self._out, self._type = stream, np.dtype(f"<u{item_size}")
        self._compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
        self._ids: list[int] = []
        self._entries: list[tuple[int, int, int]] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        import xxhash

        raw = tokens.astype(self._type).tobytes()
        frame = self._compress(raw)
        self._out.write(frame)
        self._ids.append(NO_ID if doc_id is None else doc_id)
        self._entries.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.n_tokens += len(tokens)

    def finish(self) -> int:
        """Write the document ids and the seek table; returns the documents."""
        index = struct.pack("<I", self._type.itemsize) + np.array(self._ids, "<i8").tobytes()
        self._out.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
        table = np.array(self._entries, "<u4").tobytes()
        self._out.write(struct.pack("<II", SEEK_SKIPPABLE, len(table) + 9) + table
                        + struct.pack("<IBI", len(self._ids), HAS_CHECKSUMS, SEEK_MAGIC))
        return len(self._ids)


class TokenFileReader:
    """Random access to the documents of one file."""

    def __init__(self, stream, size: int):
        """``stream`` is a seekable binary file of ``size`` bytes."""
        self._in = stream
        count, _, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != SEEK_MAGIC:
            raise ValueError("no seek table at the end of the file")
        table_at = size - 9 - 12 * count
        self._entries = np.frombuffer(self._read(table_at, 12 * count), "<u4").reshape(-1, 3)
        index = self._read(table_at - 8 - 8 * count - 4, 4 + 8 * count)
        self._type = np.dtype(f"<u{struct.unpack('<I', index[:4])[0]}")
        self.doc_ids = np.frombuffer(index, "<i8", offset=4)
        self._begins = np.concatenate([[0], np.cumsum(self._entries[:, 0], dtype=np.int64)])

    def _read(self, at: int, size: int) -> bytes:
        self._in.seek(at)
        return self._in.read(size)

    def __len__(self) -> int:
        return len(self.doc_ids)

    def tokens(self, position: int) -> np.ndarray:
        """Ids of the document at ``position``; only its frame is read."""
        import xxhash
        import zstandard

        packed, size, check = (int(x) for x in self._entries[position])
        raw = zstandard.ZstdDecompressor().decompress(
            self._read(int(self._begins[position]), packed), max_output_size=max(size, 1))
        if len(raw) != size or xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {position} is damaged")
        return np.frombuffer(raw, self._type)


def write_token_files(docs: DataFrame, tokenizer_path: str, out_dir: str,
                      end_id: int | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every text and write files in ascending order of ``id_col``.

    ``out_dir`` is shared storage that all executors reach.  Returns the
    manifest, one row per file, which is also stored there: ``part`` numbers
    the files in document order.  The rows are sorted across files by range,
    so no task holds more than its share.  A task that is run again writes a
    new file, and the manifest names only files of completed tasks.

    ``end_id`` is appended to each document.  A null text is written as empty,
    a null id sorts first, and repeated rows are written as often as they
    occur, equal ids ordered by a hash of the text.  No rows, no files.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shipped = docs.sparkSession.sparkContext.broadcast(f.read())
    tail = [] if end_id is None else [end_id]

    def write(batches):
        from pyspark import TaskContext
        from tokenizers import Tokenizer

        first = next(batches, None)
        if first is None:
            return
        encoder = TextEncoder(shipped.value)
        largest = max(Tokenizer.from_str(shipped.value).get_vocab_size(), *tail, 0)
        part = TaskContext.get().partitionId()
        files, folder = FileSystem.from_uri(out_dir)
        path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        with files.open_output_stream(path, compression=None) as stream:
            writer = TokenFileWriter(stream, 2 if largest < 1 << 16 else 4)
            for batch in bounded(_again(first, batches), "text", 16 << 20):
                ids = batch.column(0).to_pylist()
                for doc_id, tokens in zip(ids, encoder.encode(texts_of(batch, "text")),
                                          strict=True):
                    writer.add(doc_id, np.append(tokens, np.array(tail, np.uint32)))
            n_docs = writer.finish()
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "path": [path], "n_docs": [n_docs],
             "n_tokens": [writer.n_tokens]})

    files, folder = FileSystem.from_uri(out_dir)
    files.create_dir(folder, recursive=True)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    tie = F.xxhash64("text")
    (rows.repartitionByRange("id", tie).sortWithinPartitions("id", tie)
     .mapInArrow(write, MANIFEST).write.parquet(f"{out_dir}/manifest"))
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{out_dir}/manifest")


def _again(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def read_token_digests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all files back: per document its place and a checksum of its ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{out_dir}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so the running total is small.
    placed = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches):
        files, _ = FileSystem.from_uri(out_dir)
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(),
                                   strict=True):
                with files.open_input_file(path) as stream:
                    reader = TokenFileReader(stream, stream.size())
                    sizes, sums = [], []
                    for position in range(len(reader)):
                        tokens = reader.tokens(position)
                        sizes.append(len(tokens))
                        sums.append(zlib.crc32(tokens.astype("<u4").tobytes()))
                sizes = np.array(sizes, np.int64)
                ids = reader.doc_ids
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NO_ID),
                     pa.array(start + np.cumsum(sizes) - sizes), pa.array(sizes),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = max(1, spark.sparkContext.defaultParallelism * 4)
    return (placed.select("path", "start").repartition(tasks)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
