"""Text quality from random-indexing word vectors and a small neural network."""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import saved

SIZE = 64
ONES = 4  # entries of an index vector that aren't 0
COMMON = 1 << 23  # words that are at least one in so many are looked up in memory,
MOST = 1 << 17  # the most frequent ones if there are more than that
HELD = 6_000_000  # tokens that a task gathers before it sends what it has of their words
TEXTS = 20_000  # texts that it gathers at most, when it also sends something for each of them
_CLEANED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@functools.cache
def _kinds() -> np.ndarray:
    """For each character: 0 for space, 1 for what a word has, 2 for other signs."""
    text = "".join(map(chr, range(0x110000)))
    kinds = np.full(len(text), 2, np.uint8)
    for kind, pattern in enumerate((r"\s+", r"\w+")):
        for found in re.finditer(pattern, text):
            kinds[found.start():found.end()] = kind
    return kinds


def _places(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of each word's index vector, from the word's hash."""
    bits = words.view(np.uint64)[:, None] >> np.arange(0, 7 * ONES, 7, dtype=np.uint64)
    return (bits % np.uint64(SIZE)).astype(np.int64), 1 - 2 * (bits >> np.uint64(6) & np.uint64(1)).astype(np.int64)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words and runs of other signs, and how many each text has.

    Texts are cut where the kind of character changes, all at once, and each distinct piece is hashed once.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data, ends = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]
    kinds = _kinds()[data]
    at = np.flatnonzero(data >= 0xC0)  # characters of more than one byte
    more = 1 + (data[at] >= 0xE0) + (data[at] >= 0xF0)
    code = (data[at] & 0x3F >> more).astype(np.int32)
    for i in range(1, 4):
        code[more >= i] = code[more >= i] << 6 | data[at[more >= i] + i] & 0x3F
    for i in range(4):
        kinds[at[more >= i] + i] = _kinds()[code[more >= i]]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = kinds[1:] != kinds[:-1]
    cut[ends] = True
    cuts = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces.dictionary.to_pylist()), np.uint64, len(pieces.dictionary)).view(np.int64)
    word = kinds[cuts[:-1]] > 0
    return hashes[pieces.indices.to_numpy()[word]], np.diff(np.append(0, np.cumsum(word))[np.searchsorted(cuts, ends)])


def _rows(table: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in table], pa.binary())


def _packed(table: np.ndarray) -> pa.Array:
    """Rows of whole numbers, each in one, two or eight bytes a number: most words are rare and have small sums."""
    most = np.abs(table).max(1, initial=0)
    rows = [row.tobytes() for row in table.astype("<i1")]
    for i in np.flatnonzero(most > 127):
        rows[i] = table[i].astype("<i2" if most[i] < 1 << 15 else "<i8").tobytes()
    return pa.array(rows, pa.binary())


def _unpacked(column: pa.Array) -> np.ndarray:
    """The rows that :func:`_packed` made."""
    rows, table = column.to_pylist(), np.zeros((len(column), SIZE + 1), np.int64)
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    for kind in ("<i1", "<i2", "<i8"):
        at = np.flatnonzero(sizes == (SIZE + 1) * np.dtype(kind).itemsize)
        table[at] = np.frombuffer(b"".join([rows[i] for i in at]), kind).reshape(-1, SIZE + 1)
    return table


def _directions(sums: np.ndarray) -> np.ndarray:
    """Each word's context at length 1."""
    context = sums[:, :SIZE].astype(float)
    return context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1)


def _vectors(words: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Each word's context at length 1, plus its index vector; then a 1, so that sums of vectors count their words."""
    table = np.column_stack([_directions(sums), np.ones(len(words))])
    places, signs = _places(words)
    np.add.at(table, (np.arange(len(words))[:, None], places), signs / ONES ** 0.5)
    return table


def _squeezed(numbers: np.ndarray) -> bytes:
    """Whole numbers of 64 bits, compressed byte place by byte place: the upper places of small ones are all 0."""
    folded = numbers << 1 ^ numbers >> 63  # small negative numbers become small positive ones
    return pa.compress(folded.reshape(-1, 1).view(np.uint8).T.tobytes(), codec="zstd", asbytes=True)


def _restored(data: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that :func:`_squeezed` made."""
    places = np.frombuffer(pa.decompress(data, 8 * size, codec="zstd", asbytes=True), np.uint8).reshape(8, size)
    folded = np.ascontiguousarray(places.T).view(np.uint64)[:, 0]
    return (folded >> np.uint64(1)).view(np.int64) ^ -(folded & np.uint64(1)).view(np.int64)


def _contexts(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The distinct words, and for each the sum of its neighbours' index vectors and how often it occurs.

    They come in groups of words whose hashes start with the same ten bits.
    """
    place = np.arange(1, len(words) + 1) + np.repeat(np.arange(len(sizes)), sizes)
    near = np.full(len(words) + len(sizes) + 1, -1, np.int32)  # with a gap between texts
    near[place] = words & (1 << 7 * ONES) - 1
    order = np.argsort(words, kind="stable")
    groups = words[order] >> 54
    cuts = np.flatnonzero(np.diff(groups, prepend=-1024, append=1024))
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        here = order[start:end]
        found, at, counts = np.unique(words[here], return_inverse=True, return_counts=True)
        total = np.zeros(len(found) * 2 * SIZE, np.int64)
        for side in (-1, 1):
            index = near[place[here] + side]
            rows, index = at[index >= 0] * 2 * SIZE, index[index >= 0]
            for i in range(ONES):  # six bits for the place, one for the sign
                total += np.bincount(rows + (index >> 7 * i & 127), minlength=len(total))
        plus, minus = total.reshape(-1, 2, SIZE).transpose(1, 0, 2)
        yield int(groups[start]), found, np.column_stack([plus - minus, counts])


def _summed(words: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row for each distinct word: the sum of its rows."""
    order = np.argsort(words, kind="stable")
    words = words[order]
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1])[:len(words)])
    return words[first], np.add.reduceat(table[order], first)


_GROUPS = pa.schema([("row", pa.int64()), ("group", pa.int32()), ("size", pa.int32()), ("words", pa.binary()), ("sums", pa.binary()),
                     ("texts", pa.binary()), ("ids", pa.list_(pa.int64()))])
_COLUMNS = "row long, group int, size int, words binary, sums binary, texts binary, ids array<long>"


def _group(group: int, words: np.ndarray, table: np.ndarray | None = None, row: int | None = None) -> pa.RecordBatch:
    """A row for words in order whose hashes start alike, with their sums if given."""
    return pa.RecordBatch.from_pylist([{"row": row, "group": group, "size": len(words), "words": _squeezed(np.diff(words, prepend=0)),
                                        "sums": None if table is None else _squeezed(table.ravel())}], _GROUPS)


def _split(words: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The groups of words in order, by the first ten bits of their hashes."""
    cuts = np.flatnonzero(np.diff(words >> 54, prepend=-1024, append=1024))
    for start, end in itertools.pairwise(cuts):
        yield int(words[start] >> 54), slice(start, end)


def _totals(rows: Iterator[dict]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of a group's rows and their sums."""
    words, table, parts = np.empty(0, np.int64), np.empty((0, SIZE + 1), np.int64), []
    for row in itertools.chain(rows, [None]):
        if row:
            n = row["size"]
            parts.append((np.cumsum(_restored(row["words"], n)), _restored(row["sums"], n * (SIZE + 1)).reshape(n, -1)))
        if not row or sum(len(x) for x, _ in parts) > 50_000:
            words, table = _summed(*(np.concatenate(x) for x in zip((words, table), *parts, strict=True)))
            parts.clear()
    return words, table


def _in_order(rows: DataFrame, key: str, *then: str) -> DataFrame:
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, key).sortWithinPartitions(key, *then)


def _saved(rows: DataFrame, name: str) -> DataFrame:
    """Like :func:`saved`; Spark then drops the shuffle files that the table was made from, which nothing reads again."""
    conf = rows.sparkSession.conf
    before = conf.get(_CLEANED, None)
    conf.set(_CLEANED, "true")
    try:
        return saved(rows, name)
    finally:
        conf.unset(_CLEANED) if before is None else conf.set(_CLEANED, before)


def word_vectors(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Learn a vector for each word from its neighbours in all documents.

    Each word has a sparse random index vector. A word's context is the sum of the
    index vectors next to it, over the whole corpus; its vector is that sum at
    length 1, plus the word's own index vector. Returns ``word`` (its hash), ``n`` (how often it
    occurs) and ``context``, the packed sum, which takes less room than the vector that follows from it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def sums() -> Iterator[pa.RecordBatch]:
            words, sizes = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            for group, found, table in _contexts(words, sizes):
                yield _group(group, found, table)

        for batch in batches:
            for start in range(0, len(batch), 1000):
                held.append(_words(batch.column(0).slice(start, 1000)))
                if sum(len(words) for words, _ in held) >= HELD:
                    yield from sums()
        if held:
            yield from sums()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in itertools.groupby(rows, lambda row: row["group"]):
            words, table = _totals(group)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(table[:, SIZE]), _packed(table)], ["word", "n", "context"])

    contexts = docs.select(text_col).mapInArrow(count, _COLUMNS).select("group", "size", "words", "sums")
    return _saved(_in_order(contexts, "group").mapInArrow(finish, "word long, n long, context binary"), "quality-words")


def document_vectors(docs: DataFrame, vectors: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The mean vector of each whole text's words; zeros for a text without words.

    Most of a text are common words, whose vectors every task holds; their number is limited. Of the
    others, a task asks for each word once for all texts that it has gathered, and the answers meet these texts' sums.
    """
    sizes = vectors.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    held = sizes["n"][(sizes["n"] * COMMON >= (sizes["n"] * sizes["count"]).sum()) & (sizes["count"].cumsum() <= MOST)]
    least = int(held.min()) if len(held) else np.iinfo(np.int64).max
    common = vectors.filter(F.col("n") >= least).select("word", "context").toPandas().sort_values("word")
    keys = np.append(common["word"].to_numpy(np.int64), np.iinfo(np.int64).max)
    contexts = pa.array(common["context"], pa.binary())  # a third of the vectors' size

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.empty((len(contexts), SIZE + 1), "<f4")
        for start in range(0, len(table), 10_000):
            here = slice(start, min(start + 10_000, len(table)))
            table[here] = _vectors(keys[here], _unpacked(contexts[here]))
        held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]] = []

        def gathered() -> Iterator[pa.RecordBatch]:
            parts, sums, rare, counts = zip(*held, strict=True)
            held.clear()
            row, counts = parts[0].column(0)[0].as_py(), np.concatenate(counts)
            words, at, times = np.unique(np.concatenate(rare), return_inverse=True, return_counts=True)
            texts = np.repeat(np.arange(len(counts)), counts)[np.argsort(at, kind="stable")]
            yield pa.RecordBatch.from_pylist([{
                "row": row, "group": xxhash.xxh64_intdigest(str(row)) % 1024 - 512, "size": len(words), "words": _squeezed(times),
                "sums": np.concatenate(sums).tobytes(), "texts": _squeezed(texts), "ids": [i for p in parts for i in p.column(1).to_pylist()]}], _GROUPS)
            for group, here in _split(words):
                yield _group(group, words[here], row=row)

        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                words, sizes = _words(part.column(2))
                at = np.searchsorted(keys[:-1], words)
                known, ends = keys[at] == words, np.cumsum(sizes)
                known &= at < len(table)
                sums = np.zeros((len(part), SIZE + 1), "<f4")
                for i, (n, e) in enumerate(zip(sizes, ends, strict=True)):
                    sums[i] = table[at[e - n:e][known[e - n:e]]].sum(0, dtype=np.float64)
                rare, texts = words[~known], np.repeat(np.arange(len(part)), sizes)[~known]
                found, more = _summed(texts, _vectors(rare, np.zeros((len(rare), SIZE))))  # their contexts are still to come
                sums[found] += more
                held.append((part, sums, rare, np.bincount(texts, minlength=len(part))))
                if sum(len(p) for p, *_ in held) >= TEXTS or sum(s[:, SIZE].sum() for _, s, *_ in held) >= HELD:
                    yield from gathered()
        if held:
            yield from gathered()

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sums = _summed(batch.column(0).to_numpy(), _unpacked(batch.column(1)))
            for key, here in _split(words):
                yield _group(key, words[here], sums[here])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        words, sums = np.array([np.iinfo(np.int64).max]), np.zeros((1, SIZE + 1), np.int64)
        for (_, total), own in itertools.groupby(rows, lambda row: (row["group"], row["row"] is None)):
            if total:  # these come first in a group
                words, sums = (np.concatenate(x) for x in zip(_totals(own), (words[-1:], sums[-1:]), strict=True))
                continue
            for row in own:
                if row["ids"] is None:
                    asked = np.cumsum(_restored(row["words"], row["size"]))
                    at = np.searchsorted(words, asked)
                    at[words[at] != asked] = -1
                    row |= {"words": None, "sums": _squeezed(sums[at, :SIZE].ravel())}
                else:
                    row["group"] = None
                yield pa.RecordBatch.from_pylist([row], _GROUPS)

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, own in itertools.groupby(rows, lambda row: row["row"]):
            first = next(own)  # the texts; then the contexts of their words, in order
            sums = np.frombuffer(first["sums"], "<f4").reshape(-1, SIZE + 1).astype(float)
            times, start = _restored(first["words"], first["size"]), 0
            ends = np.append(0, np.cumsum(times))
            texts = _restored(first["texts"], ends[-1])
            for row in own:
                end = start + row["size"]
                context = _directions(_restored(row["sums"], row["size"] * SIZE).reshape(-1, SIZE))
                found, more = _summed(texts[ends[start]:ends[end]], np.repeat(context, times[start:end], axis=0))
                sums[found, :SIZE] += more
                start = end
            means = sums[:, :SIZE] / np.maximum(sums[:, SIZE:], 1)
            yield pa.RecordBatch.from_arrays([pa.array(first["ids"], pa.int64()), _rows(means.astype("<f4"))], ["doc_id", "vector"])

    pooled = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(pool, _COLUMNS)
    others = vectors.filter(F.col("n") < least).select("word", "context").mapInArrow(group, _COLUMNS)
    answers = _in_order(pooled.union(others), "group", "row").mapInArrow(answer, _COLUMNS)
    return _in_order(answers, "row", "group").mapInArrow(mean, "doc_id long, vector binary")


class Network:
    """Two layers, trained by Adam on log loss; a temperature then calibrates its probabilities."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, decay: float = 1e-4):
        random = np.random.default_rng(2)
        self.mean, self.scale, self.temperature = x.mean(0), x.std(0) + 1e-6, 1.0
        self.weights = [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
                        random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        fit = np.arange(len(y)) % 5 != 0  # every fifth row calibrates
        x, rows, step = (x - self.mean) / self.scale, np.flatnonzero(fit), 0
        for _ in range(epochs):
            random.shuffle(rows)
            for batch in np.array_split(rows, max(1, len(rows) // 128)):
                a, b, c, d = self.weights
                inner = np.maximum(x[batch] @ a + b, 0)
                error = (1 / (1 + np.exp(-(inner @ c + d))) - y[batch]) / max(1, len(batch))
                back = np.outer(error, c) * (inner > 0)
                slopes = [x[batch].T @ back + decay * a, back.sum(0), inner.T @ error + decay * c, error.sum(keepdims=True)]
                step += 1
                for w, g, m, v in zip(self.weights, slopes, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        held, truth = self._logit(x[~fit]), y[~fit]
        losses = {t: np.logaddexp(0, np.where(truth == 1, -held, held) / t).sum() for t in np.geomspace(0.5, 8, 41)}
        self.temperature = min(losses, key=losses.get)

    def _logit(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum(x @ a + b, 0) @ c + d

    def __call__(self, x: np.ndarray) -> np.ndarray:
        logit = self._logit((x - self.mean) / self.scale) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def score(docs: DataFrame, labels: DataFrame, samples: int = 20_000, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Score every text by how likely it is good, as ``labels`` (``doc_id``, ``label`` 0 or 1) mark it.

    The network learns from at most ``samples`` labelled documents, chosen by the hash of
    their ids; word vectors come from the whole corpus. Null and empty texts get a
    score like others. With labels of one kind only, or none, the score is
    their share of ones, or 0.5.
    """
    pooled = _saved(document_vectors(docs, word_vectors(docs, text_col), id_col, text_col), "quality-vectors")
    chosen = labels.filter("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label")) \
        .join(pooled.select("doc_id"), "doc_id", "left_semi") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(samples)
    known = pooled.join(chosen, "doc_id").dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    y = known["label"].to_numpy(float)
    if len(set(y)) == 2:
        model = Network(np.frombuffer(b"".join(known["vector"]), "<f4").reshape(-1, SIZE).astype(float), y)
    else:
        share = y.mean() if len(y) else 0.5

        def model(x: np.ndarray) -> np.ndarray:
            return np.full(len(x), share)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = np.frombuffer(b"".join(frame["vector"]), "<f4").reshape(-1, SIZE).astype(float)
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "score": model(x)})

    return pooled.mapInPandas(run, "doc_id long, score double")
