"""Removal of passages that occur earlier in the corpus, at any byte position.

A repeat is a string of 100 bytes that also starts earlier. Comparing the suffixes at
all positions would move many times the corpus. Instead each string of 100
bytes is represented by the suffix at one place inside it, its anchor: the 32-byte gram with
the least hash. Equal strings have their anchor at the same place, so
they meet where suffixes are grouped by their first 32 bytes; there is an anchor for
about every 35 positions. Only anchors whose gram occurs again send their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset as pads
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.common import new_path

LENGTH, GRAM = 100, 32
SPAN = LENGTH - GRAM + 1  # grams in a string
CHUNK = 1 << 20
_U = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), "<u8", padded.tobytes(), strides=(1,)).astype(np.uint64)


def _window_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of x[i:i + width] for each i, in two passes over blocks."""
    n = len(x)
    padded = np.concatenate([x, np.full(-n % width + width, np.iinfo(x.dtype).max, x.dtype)]).reshape(-1, width)
    head = np.minimum.accumulate(padded, axis=1).ravel()
    tail = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(tail[:n], head[width - 1:n + width - 1])


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The anchors of all strings in each text.

    Returns index of the text, hash of the gram, its position, and the first and last
    start of the strings that it stands for.
    """
    none = np.empty(0, np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return none, none, none, none, none
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    word = _words(data)
    gram = np.zeros(len(data), np.uint64)
    for i in range(0, GRAM, 8):
        gram[:len(data) - i] = _mixed(gram[:len(data) - i] + word[i:]) * _U(0x9E3779B97F4A7C15)
    # The position in the lower half makes the leftmost of equal hashes the least.
    ranked = (gram >> _U(32) << _U(32)) | np.arange(len(data), dtype=np.uint64)
    text = np.repeat(np.arange(len(texts)), sizes)
    starts = np.flatnonzero(np.arange(len(data)) + LENGTH <= ends[text])
    if not len(starts):
        return none, none, none, none, none
    at = (_window_min(ranked, SPAN)[starts] & _U(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.concatenate([first[1:], [len(at)]]) - 1
    at, text = at[first], text[at[first]]
    begin = (ends - sizes)[text]
    return text, gram[at].view(np.int64), at - begin, starts[first] - begin, starts[last] - begin


def later_strings(rows: pd.DataFrame, told: int = 0) -> tuple[pd.DataFrame, np.ndarray]:
    """Find the strings that occur in an earlier row or place.

    ``rows`` are anchors in order of gram, document and position; ``text`` is what their
    strings cover. Returns runs of later strings, except in the first ``told`` rows,
    and which rows hold a first one.
    """
    number = (rows["last"] - rows["first"] + 1).to_numpy()
    sizes = rows["text"].str.len().to_numpy()
    owner = np.repeat(np.arange(len(rows)), number)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    at = (np.cumsum(sizes) - sizes)[owner] + step
    word = _words(np.frombuffer(b"".join(rows["text"]), np.uint8))
    pieces = [*range(0, LENGTH - 8, 8), LENGTH - 8]
    key = np.zeros(len(at), np.uint64)
    for i in pieces:
        key = _mixed(key + word[at + i]) * _U(0x9E3779B97F4A7C15)
    _, first, group = np.unique(key, return_index=True, return_inverse=True)
    first = first[group]
    later = first < np.arange(len(at))
    for i in pieces:
        later &= word[at + i] == word[at[first] + i]
    doc, start = rows["doc_id"].to_numpy()[owner], rows["first"].to_numpy()[owner] + step
    later &= (doc[first] != doc) | (start[first] != start)  # a row that repeats its own id isn't earlier
    hit = np.flatnonzero(later & (owner >= told))
    new = np.concatenate([[True], (np.diff(hit) != 1) | (np.diff(owner[hit]) != 0)])[:len(hit)]
    begin = np.flatnonzero(new)
    end = np.concatenate([begin[1:], [len(hit)]])[:len(begin)] - 1
    runs = pd.DataFrame({"part": rows["part"].to_numpy()[owner[hit[begin]]], "doc_id": doc[hit[begin]],
                         "start": start[hit[begin]], "end": start[hit[end]] + LENGTH})
    return runs, np.bincount(owner[~later], minlength=len(rows)) > 0


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare rows that come in order of their gram, a chunk at a time.

    Of the gram at the end of a chunk, the rows with strings seen for the first time
    are carried on, so a gram of any length takes little memory.
    """
    held, told = pd.DataFrame(), 0
    for frame in frames:
        held = pd.concat([held, frame], ignore_index=True)
        if (held["last"] - held["first"] + 1)[told:].sum() >= CHUNK:
            runs, new = later_strings(held, told)
            yield runs
            held = held[(held["gram"] == held["gram"].iloc[-1]).to_numpy() & new].reset_index(drop=True)
            told = len(held)
    if len(held) > told:
        yield later_strings(held, told)[0]


class _Side:
    """Rows that belong to the documents of one part of the input, read when it comes."""

    def __init__(self, path: str):
        self.fs, self.path = fs.FileSystem.from_uri(path)
        self.part: int | None = None
        self.rows: dict[int, np.ndarray] = {}

    def __call__(self, part: int, doc_id: int | None) -> np.ndarray | None:
        if part != self.part:
            folder = f"{self.path}/part={part}"
            self.part, self.rows = part, {}
            if self.fs.get_file_info(folder).type != fs.FileType.NotFound:
                frame = pads.dataset(folder, filesystem=self.fs, format="parquet").to_table().to_pandas() \
                    .sort_values(["doc_id", "a", "b", "c"])
                ids, first = np.unique(frame["doc_id"].to_numpy(), return_index=True)
                values = frame[["a", "b", "c"]].to_numpy()
                self.rows = dict(zip(ids.tolist(), np.split(values, first[1:]), strict=True))
        return self.rows.get(doc_id)


def _by_part(rows: DataFrame, path: str) -> str:
    """Write the rows of each part of the input to a folder of its own."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows.repartition(n, "part").write.partitionBy("part").option("compression", "zstd").parquet(path)
    return path


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte that is covered by a 100-byte string which also starts earlier.

    Earlier is in a document with a smaller id, or further left in the same one. Texts are
    compared as UTF-8 and as they came, whatever is removed elsewhere; a null text is
    empty. Returns ``doc_id``, ``kept`` (the bytes left), ``n_bytes``, and the removed
    ``spans`` (start and end, exclusive, of each maximal run). Documents without
    an id are returned whole and not compared. The input is read three times and never
    shuffled: what others need to know of a document, or it of them, is kept by the
    input's parts in the shared folder.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
                         F.xxhash64(F.input_file_name(), F.input_file_block_start()).alias("part"))

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes], list[int]]]:
        """Documents of about two megabytes at a time."""
        ids, texts, parts, size = [], [], [], 0
        for batch in batches:
            for doc_id, text, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids.append(doc_id)
                texts.append(text)
                parts.append(part)
                size += len(text)
                if size > 2 << 20:
                    yield ids, texts, parts
                    ids, texts, parts, size = [], [], [], 0
        if ids:
            yield ids, texts, parts

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, parts in slices(batches):
            text, gram, at, first, last = anchors(texts)
            yield pa.RecordBatch.from_pydict({
                "gram": gram, "doc_id": pa.array(ids, pa.int64()).take(pa.array(text)),
                "part": np.array(parts, np.int64)[text], "place": at << 16 | (at - first) << 8 | (last - first)})

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    again = source.filter("doc_id is not null").mapInArrow(find, "gram long, doc_id long, part long, place long") \
        .repartition(n, "gram").withColumn("n", F.count("*").over(Window.partitionBy("gram"))).filter("n > 1")
    repeated = _by_part(again.select("part", "doc_id", F.col("gram").alias("a"), F.col("place").alias("b"),
                                     F.lit(0).cast("long").alias("c")), new_path(spark, "anchors"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Side(repeated)
        for ids, texts, parts in slices(batches):
            rows = []
            for doc_id, text, part in zip(ids, texts, parts, strict=True):
                found = known(part, doc_id)
                for gram, place, _ in found.tolist() if found is not None else ():
                    first = (place >> 16) - (place >> 8 & 255)
                    last = first + (place & 255)
                    rows.append((gram, doc_id, part, first, last, text[first:last + LENGTH]))
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))),
                                                 ["gram", "doc_id", "part", "first", "last", "text"])

    removed = source.mapInArrow(send, "gram long, doc_id long, part long, first long, last long, text binary") \
        .repartition(n, "gram").sortWithinPartitions("gram", "doc_id", "first") \
        .mapInPandas(_compare, "part long, doc_id long, start long, end long")
    spans = _by_part(removed.select("part", "doc_id", F.col("start").alias("a"), F.col("end").alias("b"),
                                    F.lit(0).cast("long").alias("c")), new_path(spark, "repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Side(spans)
        for ids, texts, parts in slices(batches):
            kept, runs = [], []
            for doc_id, text, part in zip(ids, texts, parts, strict=True):
                found, merged = known(part, doc_id), []
                for start, end, _ in found.tolist() if found is not None else ():
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                edges = [0, *(x for run in merged for x in run.values()), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                runs.append(merged)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(kept, pa.binary()), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "kept", "n_bytes", "spans"])

    return source.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, spans array<struct<start:long,end:long>>")
