"""Near copies of texts, by weighted MinHash signatures of word shingles.

Two texts are near copies if the weighted Jaccard similarity of their shingles
(runs of five words, with how often each occurs) reaches a threshold.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.common import WordCache, kept, saved
from storelens.operators.graph import connected_components

WORDS = 5
BANDS, ROWS = 25, 5
LEADERS = 3
_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def _nth(n: int) -> np.uint64:
    """The n-th multiple of the step, modulo 2**64."""
    return _U(n * int(_STEP) % (1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser: spreads each input over all 64 bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _word(word: str) -> int:
    """Hash of a word without the punctuation at its ends; 0 for none."""
    return xxhash.xxh64_intdigest((word.strip(string.punctuation) or word).lower()) if word else 0


def _words() -> WordCache:
    return WordCache(_word)


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: index of the text, hash, and how often it occurs.

    Case and punctuation at the ends of words don't count. A text of fewer than
    five words is one shingle; one without words has none.
    """
    known = kept(_words)
    lists = [(text or "").split() for text in texts]
    lists = [x + [""] * (WORDS - len(x)) if 0 < len(x) < WORDS else x for x in lists]
    sizes = np.array([len(x) for x in lists], np.int64)
    words = np.fromiter((known[w] for x in lists for w in x), np.uint64, sizes.sum())
    if not len(words):
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    runs = np.zeros(len(words) - WORDS + 1, np.uint64)
    for i in range(WORDS):
        runs = runs * _STEP + words[i:len(words) - WORDS + 1 + i]
    doc = np.repeat(np.arange(len(texts)), sizes)
    ends = np.cumsum(sizes)
    keep = np.flatnonzero(np.arange(len(runs)) + WORDS <= ends[doc[:len(runs)]])
    runs, doc = _mixed(runs[keep]), doc[keep]
    _, at, counts = np.unique(_mixed(runs + doc.astype(np.uint64) * _STEP), return_index=True, return_counts=True)
    return doc[at], runs[at], counts


def signatures(texts: list[str | None], size: int = BANDS * ROWS) -> tuple[np.ndarray, np.ndarray]:
    """BagMinHash: a signature per text, and which texts have one.

    The weights of a shingle are cut at 1, 2, 4, 8, ... Each interval has a Poisson
    process of its own, whose rate is the interval's width; a process gives
    points in order of time, each at a random slot and a random weight. Points above the
    shingle's weight don't count. A slot keeps its earliest point, so two
    texts agree in a slot with a probability equal to their weighted Jaccard
    similarity. A process ends when it is later than all slots of its text.
    """
    doc, shingle, count = shingles(texts)
    slots = np.full(len(texts) * size, np.iinfo(np.uint64).max)
    parts, low = [], 0
    while (over := count > low).any():
        width = max(1, low)
        parts.append((doc[over], _mixed(shingle[over] + _nth(low + 1)), np.full(over.sum(), float(width)),
                      np.minimum(1.0, (count[over] - low) / width)))
        low = low * 2 or 1
    if parts:
        doc, key, rate, part = (np.concatenate(x) for x in zip(*parts, strict=True))
        time, point = np.zeros(len(doc)), 0
        while len(doc):
            point += 1
            draw = _mixed(key + _nth(point))
            time = time - np.log1p(-(draw >> _U(11)).astype(float) * 2.0 ** -53) / rate
            other = _mixed(draw)
            counts = (other >> _U(32)).astype(float) * 2.0 ** -32 < part
            # Time in the upper half, so that the least value is the earliest point.
            value = time.astype(np.float32).view(np.uint32).astype(np.uint64) << _U(32) | draw >> _U(32)
            slot = doc * size + ((other & _U(0xFFFFFFFF)) % _U(size)).astype(np.int64)
            np.minimum.at(slots, slot[counts], value[counts])
            alive = value < slots.reshape(-1, size).max(1)[doc]
            doc, key, rate, part, time = (x[alive] for x in (doc, key, rate, part, time))
    table = slots.reshape(-1, size)
    return (table & _U(0xFFFFFFFF)).astype(np.uint64), table[:, 0] != np.iinfo(np.uint64).max


def similarity(a: list[str], b: list[str]) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts."""
    (da, sa, ca), (db, sb, cb) = shingles(a), shingles(b)
    key = np.concatenate([_mixed(s + d.astype(np.uint64) * _STEP) for d, s in ((da, sa), (db, sb))])
    _, at = np.unique(key, return_inverse=True)
    weights = np.zeros((2, at.max() + 1 if len(at) else 0), np.int64)
    weights[0, at[:len(da)]], weights[1, at[len(da):]] = ca, cb
    owner = np.zeros(weights.shape[1], np.int64)
    owner[at] = np.concatenate([da, db])
    least, most = (np.bincount(owner, f(weights, axis=0), minlength=len(a)) for f in (np.min, np.max))
    return least / np.maximum(most, 1)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            table, full = signatures(part.column(2).to_pylist())
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(part), BANDS))
            for row in range(ROWS):
                keys = _mixed(keys * _STEP + table[:, row::ROWS])
            lists = [x if ok else [] for x, ok in zip(keys.view(np.int64).tolist(), full, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(lists, pa.list_(pa.int64()))],
                                             ["id", "content", "bands"])


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each occurrence of each shingle: equal texts have equal sets of them."""
    for batch in batches:
        for start in range(0, len(batch), 64):
            part = batch.slice(start, 64)
            doc, shingle, count = shingles(part.column(3).to_pylist())
            turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            doc, shingle = np.repeat(doc, count), np.repeat(shingle, count)
            element = _mixed(shingle + turn.astype(np.uint64) * _STEP).view(np.int64)
            columns = [part.column(i).take(pa.array(doc)) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.bincount(doc)[doc]), pa.array(element)],
                                             ["id", "version", "label", "size", "element"])


def _pairs_by_rare_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """All pairs of texts with different labels that can reach the threshold.

    ``texts`` has ``id``, ``version``, ``label`` and ``text``. The shingles of each text are put in one
    order, the most common last. What two texts share begins at their first common shingle,
    so both must have enough left from there on. For a passage that a crowd
    shares this is the passage itself: it makes no pairs unless it is most of both texts.
    """
    rows = saved(texts.mapInArrow(_elements, "id long, version long, label long, size long, element long"), "near-shingles")
    shared = rows.groupBy("element").agg(F.count("*").alias("n")).filter("n > 1")
    order = Window.partitionBy("id", "version").orderBy(F.desc("n"), "element")
    rare = saved(rows.join(shared, "element").withColumn("rest", F.row_number().over(order))
                 .filter(F.col("rest") >= threshold * F.col("size") - 1e-6).drop("n", "version"), "near-rare")
    small, large = (rare.select("element", *[F.col(c).alias(f"{c}_{x}") for c in ("id", "label", "size", "rest")])
                    for x in "ab")
    enough = threshold / (1 + threshold)
    return small.filter(F.col("rest_a") >= 2 * enough * F.col("size_a") - 1e-6).join(
        large, (small["element"] == large["element"]) & (F.col("label_a") != F.col("label_b"))
        & (F.struct("size_a", "id_a") < F.struct("size_b", "id_b"))
        & (F.least("rest_a", "rest_b") >= enough * (F.col("size_a") + F.col("size_b")) - 1e-6)) \
        .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def near_copies(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Return each document's ``class_id``: the smallest id among its copies and near copies.

    Exact copies are one text from the start. Texts that agree in a whole band of
    the signature are candidates (at similarity 0.8, fewer than 1 in 10,000 pairs agree in
    none). In each band, a text is first compared with the three of its group that share most
    bands with others, the likely originals; groups of up to four texts are thereby compared in
    full. Where a larger group doesn't become one class by that, its members are compared with
    all texts of other classes that share enough rare shingles with them, so no
    candidate is left out. Pairs whose shingles overlap enough are linked, and linked texts
    form a class. Null and empty texts are copies of each other only. A null id has a null class.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.unhex(F.sha2(text, 256)).alias("content"),
                         text.alias("text"))
    signed = saved(source.mapInArrow(_band_keys, "id long, content binary, bands array<long>"), "near-signatures")
    texts = saved(signed.groupBy("content").agg(F.min_by("bands", "id").alias("bands"), F.min("id").alias("text_id"))
                  .filter("text_id is not null"), "near-texts")
    rows = texts.select("text_id", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    grouped = saved(rows.join(shared, "band"), "near-bands")
    members = grouped.join(grouped.groupBy("text_id").agg(F.sum("n").alias("links")), "text_id")
    turn = F.row_number().over(Window.partitionBy("band").orderBy(F.desc("links"), "text_id"))
    leaders = members.withColumn("_turn", turn).filter(F.col("_turn") <= LEADERS) \
        .select("band", F.col("text_id").alias("leader"))
    pairs = saved(members.join(leaders, "band").filter("text_id != leader")
                  .select(F.least("text_id", "leader").alias("a"), F.greatest("text_id", "leader").alias("b"))
                  .distinct(), "near-pairs")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                same = similarity(part.column(2).to_pylist(), part.column(3).to_pylist()) >= threshold
                yield part.select([0, 1]).filter(pa.array(same))

    def linked(pairs: DataFrame) -> DataFrame:
        left = source.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
        right = source.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
        return saved(pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
                     .mapInArrow(verify, "a long, b long"), "near-links")

    links = linked(pairs)
    labels = connected_components(links, "a", "b")
    large = grouped.filter(F.col("n") > LEADERS + 1).join(labels, F.col("text_id") == F.col("node"), "left") \
        .select("band", "text_id", F.coalesce("label", "text_id").alias("label"))
    split = large.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most")).filter("least != most")
    left = saved(large.join(split, "band", "left_semi").select("text_id", "label").distinct(), "near-split")
    if not left.isEmpty():
        again = source.join(left, F.col("id") == F.col("text_id")).dropDuplicates(["id", "content"]) \
            .select("id", F.xxhash64("content").alias("version"), "label", "text")
        more = linked(saved(_pairs_by_rare_shingles(again, threshold), "near-pairs"))
        if not more.isEmpty():
            labels = connected_components(links.union(more), "a", "b")
    classes = texts.join(labels, F.col("text_id") == F.col("node"), "left") \
        .select("content", F.coalesce("label", "text_id").alias("class_id"))
    return signed.select("id", "content").join(classes, "content", "left") \
        .select(F.col("id").alias(id_col), F.when(F.col("id").isNotNull(), F.col("class_id")).alias("class_id"))
