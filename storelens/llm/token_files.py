"""Token ids in compressed files that can be read one document at a time.

A file is a row of independent zstandard frames, followed by two skippable
frames, so that any zstandard tool can also decompress it as a whole:

* one frame or more for each document, with its ids as little-endian integers
  (16 bits if the vocabulary allows, else 32);
* the documents: an Arrow table with each one's id, number of ids and frames;
* the seek table of the zstandard seekable format: each frame's compressed and
  original size and the low 32 bits of the XXH64 of its content.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.common import saved
from storelens.llm.tokens import encoder

INDEX, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES = 16 << 20  # a longer document takes several frames


class TokenFileWriter:
    """Writes one file; it gets its name only once it is complete."""

    def __init__(self, path: str, width: int):
        self.fs, self.path = fs.FileSystem.from_uri(path)
        self.temp = f"{self.path}.{uuid.uuid4().hex}"
        self.out = self.fs.open_output_stream(self.temp)
        self.width, self.seek, self.docs = width, [], []
        self.zstd = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        data = ids.astype(f"<u{self.width}").tobytes()
        parts = [data[i:i + FRAME_BYTES] for i in range(0, len(data), FRAME_BYTES)]
        for part in parts:
            frame = self.zstd.compress(part)
            self.out.write(frame)
            self.seek.append((len(frame), len(part), xxhash.xxh64_intdigest(part) & 0xFFFFFFFF))
        self.docs.append((doc_id, len(ids), len(parts)))

    def close(self) -> None:
        columns = zip(*self.docs) if self.docs else ([], [], [])
        table = pa.table([pa.array(c, pa.int64()) for c in columns], ["doc_id", "n_ids", "frames"],
                         metadata={"width": str(self.width)})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        index = sink.getvalue().to_pybytes()
        seek = b"".join(struct.pack("<III", *x) for x in self.seek) \
            + struct.pack("<IBI", len(self.seek), 0x80, SEEKABLE)
        for magic, body in ((INDEX, index + struct.pack("<I", len(index))), (SEEK_TABLE, seek)):
            self.out.write(struct.pack("<II", magic, len(body)) + body)
        self.out.close()
        self.fs.move(self.temp, self.path)


class TokenFile:
    """Reads single documents: only their frames are fetched, decompressed and checked."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.path, self.file = path, system.open_input_file(name)
        end = self.file.size()
        n, _, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table at its end")
        start = end - 9 - 12 * n
        self.seek = np.frombuffer(self._at(start, 12 * n), "<u4").reshape(n, 3)
        start -= 8
        (size,) = struct.unpack("<I", self._at(start - 4, 4))
        table = pa.ipc.open_stream(self._at(start - 4 - size, size)).read_all()
        self.width = int(table.schema.metadata[b"width"])
        self.doc_ids, self.n_ids = table["doc_id"].to_pylist(), table["n_ids"].to_pylist()
        self.first = np.concatenate([[0], np.cumsum(table["frames"].to_numpy())]).astype(int)
        self.offsets = np.concatenate([[0], np.cumsum(self.seek[:, 0], dtype=np.int64)])
        self.zstd = zstandard.ZstdDecompressor()

    def _at(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)

    def ids(self, i: int) -> np.ndarray:
        """The ids of the file's i-th document, as unsigned 32-bit integers."""
        parts = []
        for k in range(self.first[i], self.first[i + 1]):
            size, length, checksum = map(int, self.seek[k])
            part = self.zstd.decompress(self._at(int(self.offsets[k]), size), max_output_size=length)
            if xxhash.xxh64_intdigest(part) & 0xFFFFFFFF != checksum:
                raise ValueError(f"{self.path}: frame {k} is damaged")
            parts.append(part)
        return np.frombuffer(b"".join(parts), f"<u{self.width}").astype("<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all documents and write them in ascending id order; return the files.

    A null text counts as empty, so each document has at least ``end_id``.
    Null ids come first. ``folder`` must be one that executors share. The
    result has one row per file, in order: ``part``, ``path``, ``n_docs``,
    ``n_ids``, and ``start``, the number of ids in all files before it.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), array("I", [end_id]).tobytes()
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        part, writer, total = TaskContext.get().partitionId(), None, 0
        path = f"{folder}/part-{part:06d}.zst"
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if writer is None:
                    system, name = fs.FileSystem.from_uri(folder)
                    system.create_dir(name)
                    writer = TokenFileWriter(path, width)
                ids = np.frombuffer(encode(text.as_py()) + end, "<u4")
                writer.add(doc_id, ids)
                total += len(ids)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path],
                                              "n_docs": [len(writer.docs)], "n_ids": [total]})

    files = saved(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
                  .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
                  .mapInArrow(write, "part long, path string, n_docs long, n_ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_digests(files: DataFrame) -> DataFrame:
    """Read every document back: its place in the corpus, number of ids and their CRC-32."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, start in zip(frame.path, frame.start, strict=True):
                file = TokenFile(path)
                n = np.array(file.n_ids, np.int64)
                yield pd.DataFrame({
                    "doc_id": pd.array(file.doc_ids, "Int64"), "start": start + np.cumsum(n) - n, "n_tokens": n,
                    "ids_crc32": [zlib.crc32(file.ids(i).tobytes()) for i in range(len(n))]})

    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "start").repartition(n, "path") \
        .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
