"""Exact top-k search by BM25 over inverted indexes with block-max pruning."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset as pads
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import WordCache, kept, new_path, saved

K1, B = 1.2, 0.75
SHARD, BLOCK = 4096, 64
FREQUENT = 512  # terms of an index whose weights are kept as a table
QUERIES = 500_000
_TERM = re.compile(r"\w+")
INDEX = "docs binary, lengths binary, terms binary, sizes binary, places binary, counts binary"


def _known() -> WordCache:
    return WordCache(lambda word: xxhash.xxh64_intdigest(word) >> 1)


def terms(text: str | None) -> np.ndarray:
    """Hashes of a text's words in lower case, in order."""
    return np.array(list(map(kept(_known).__getitem__, _TERM.findall((text or "").lower()))), np.int64)


def _build(ids: list[int], texts: list[str | None]) -> tuple[bytes, ...]:
    """An inverted index: each term's documents, in order, and how often it occurs in them."""
    lists = [terms(text) for text in texts]
    lengths = np.array([len(x) for x in lists], np.int32)
    words = np.concatenate(lists)
    doc = np.repeat(np.arange(len(lists), dtype=np.int32), lengths)
    order = np.lexsort((doc, words))
    words, doc = words[order], doc[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(words) != 0) | (np.diff(doc) != 0)])[:len(words)])
    counts = np.diff(np.append(first, len(words))).astype(np.int32)
    names, sizes = np.unique(words[first], return_counts=True)
    return tuple(x.tobytes() for x in (np.array(ids, np.int64), lengths, names, sizes.astype(np.int32),
                                       doc[first], counts))


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    sizes = end - start
    return np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)


class Shard:
    """Searches one index. ``mean`` is the mean length of all documents of the corpus.

    The most frequent terms hold most of the postings, so their weights are kept as a table of terms and
    documents. Its maxima over blocks of documents tell which blocks a query can skip.
    """

    def __init__(self, row: dict, mean: float):
        self.docs, self.terms = (np.frombuffer(row[k], np.int64) for k in ("docs", "terms"))
        lengths, sizes, self.places, counts = (np.frombuffer(row[k], np.int32)
                                               for k in ("lengths", "sizes", "places", "counts"))
        self.weights = counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[self.places] / mean))
        self.first = np.append(0, np.cumsum(sizes, dtype=np.int64))
        frequent = np.argsort(-sizes, kind="stable")[:FREQUENT]
        self.column = np.full(len(sizes), -1)
        self.column[frequent] = np.arange(len(frequent))
        self.table = np.zeros((len(frequent), -(-len(self.docs) // BLOCK) * BLOCK))
        for i, (start, end) in enumerate(zip(self.first[frequent], self.first[frequent + 1], strict=True)):
            self.table[i, self.places[start:end]] = self.weights[start:end]
        self.most = self.table.reshape(len(frequent), self.table.shape[1] // BLOCK, BLOCK).max(2)
        # The same postings by document, each document's in order of their terms.
        self.by_doc = np.argsort(self.places, kind="stable")
        self.term = np.repeat(np.arange(len(sizes)), sizes)[self.by_doc]
        self.doc_first = np.append(0, np.cumsum(np.bincount(self.places, minlength=len(self.docs))))

    def top(self, ids: np.ndarray, query: np.ndarray, words: np.ndarray, idf: np.ndarray, k: int,
            least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries, scores and ids of documents that may be among a query's best ``k`` and reach its ``least``.

        ``query`` is the place in ``ids`` of each of ``words``; both are in order. Rare words are scored first. Blocks
        whose bound for the frequent ones doesn't lift any document to the k-th score so far are skipped.
        """
        n, width = len(ids), self.table.shape[1]
        if not len(self.terms):
            return query[:0], idf[:0], self.docs[:0]
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        found = self.terms[at] == words
        query, at, idf = query[found], at[found], idf[found]
        column = self.column[at]
        rare, asked = column < 0, np.zeros((n, len(self.table)))
        asked[query[~rare], column[~rare]] = idf[~rare]
        start, end = self.first[at[rare]], self.first[at[rare] + 1]
        rows = _ranges(start, end)
        scores = np.bincount(np.repeat(query[rare] * width, end - start) + self.places[rows],
                             self.weights[rows] * np.repeat(idf[rare], end - start), n * width).astype(float, copy=False).reshape(n, width)
        scores[:, :len(self.docs)][ids[:, None] == self.docs] = -np.inf

        first = np.flatnonzero(least <= 0)

        def raised() -> np.ndarray:
            new = least.copy()
            if width > k and len(first):
                new[first] = np.maximum(new[first], np.partition(scores[first], -k, axis=1)[:, -k] * (1 - 1e-9))
            return new

        least = raised()
        bound = scores.reshape(n, width // BLOCK, BLOCK).max(2) + asked @ self.most
        wanted = bound * (1 + 1e-9) >= np.maximum(least, 1e-300)[:, None]
        for i in range(width // BLOCK):
            use, part = np.flatnonzero(wanted[:, i]), slice(i * BLOCK, (i + 1) * BLOCK)
            scores[use, part] += asked[use] @ self.table[:, part]
        least = raised()
        hit, doc = np.nonzero(scores * (1 + 1e-9) >= np.maximum(least, 1e-300)[:, None])
        return hit, self._exact(query * len(self.terms) + at, idf, hit, doc), self.docs[doc]

    def _exact(self, asked: np.ndarray, idf: np.ndarray, hit: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Scores summed in order of the terms, so that equal texts tie in whichever index they are."""
        start, end = self.doc_first[doc], self.doc_first[doc + 1]
        rows, pair = _ranges(start, end), np.repeat(np.arange(len(doc)), end - start)
        key = hit[pair] * len(self.terms) + self.term[rows]
        at = np.minimum(np.searchsorted(asked, key), len(asked) - 1)
        both = np.flatnonzero(asked[at] == key)
        return np.bincount(pair[both], self.weights[self.by_doc[rows[both]]] * idf[at[both]], len(doc))


class Best:
    """The best ``k`` documents so far for each of ``n`` queries, in arrays of a fixed size."""

    def __init__(self, n: int, k: int):
        self.scores, self.docs = np.zeros((n, k)), np.zeros((n, k), np.int64)

    def add(self, query: int, scores: np.ndarray, docs: np.ndarray) -> None:
        if len(scores):
            scores, docs = np.append(self.scores[query], scores), np.append(self.docs[query], docs)
            best = np.lexsort((docs, -scores))[:self.scores.shape[1]]
            self.scores[query], self.docs[query] = scores[best], docs[best]


@contextmanager
def one_row_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Jobs run within pass single rows to Python, so a task holds one large row and not all that it was dealt."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, 1)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def search(docs: DataFrame, is_query: Column, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the ``k`` best other documents for the text of every row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``; ties go to the smaller id. All
    distinct words of a query count once, also if several rows share its id. Documents are scored by the
    frequencies and mean length of the whole corpus, so the merged result is exact. A task searches several shards
    and starts each with the k-th scores of those before. Queries take turns in blocks of ``QUERIES``, whose best
    documents fit in a task's memory.
    Documents that share no word with a query aren't found, and neither are those without an id.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), is_query.alias("ask")) \
        .filter("id is not null")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SHARD):
                ids, texts = (c.to_pylist() for c in batch.slice(start, SHARD).columns)
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in _build(ids, texts)], INDEX.replace(" binary", "").split(", "))

    index = saved(source.select("id", "text").mapInArrow(build, INDEX), "search-index")

    def frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for f in frames for r in f.itertuples()):
            yield pd.DataFrame({"term": np.frombuffer(row.terms, np.int64), "n": np.frombuffer(row.sizes, np.int32)})

    def words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lists = [np.unique(terms(text)) for text in frame["text"]]
            yield pd.DataFrame({"query_id": np.repeat(frame["id"].to_numpy(), [len(x) for x in lists]),
                                "term": np.concatenate(lists) if lists else []})

    def lengths(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"n": [len(x) // 4 for x in frame["lengths"]],
                                "total": [int(np.frombuffer(x, np.int32).sum()) for x in frame["lengths"]]})

    n, total = index.select("lengths").mapInPandas(lengths, "n long, total long").agg(F.sum("n"), F.sum("total")).first()
    mean = max(1.0, (total or 0) / (n or 1))
    held = index.select("terms", "sizes").mapInPandas(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    idf = F.log1p((F.lit(n or 0) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    path = new_path(spark, "search-queries")
    blocks = source.filter("ask").count() // QUERIES + 1
    source.filter("ask").select("id", "text").mapInPandas(words, "query_id long, term long").join(held, "term") \
        .groupBy("query_id").agg(F.sort_array(F.collect_set(F.struct("term", idf.alias("idf")))).alias("words")) \
        .select("query_id", "words.term", "words.idf", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block")) \
        .write.partitionBy("block").parquet(path)

    def find(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
        system, folder = fs.FileSystem.from_uri(f"{path}/block={block}")
        if system.get_file_info(folder).type == fs.FileType.NotFound:
            return
        asked = pads.dataset(folder, filesystem=system, format="parquet")
        ids = np.sort(asked.to_table(columns=["query_id"])["query_id"].to_numpy())
        best = Best(len(ids), k)
        for row in (r for batch in batches for r in batch.to_pylist()):
            shard = Shard(row, mean)
            for queries in asked.to_batches(batch_size=256, batch_readahead=1, fragment_readahead=1):
                own, term = queries["query_id"].to_numpy(), queries["term"]
                places = np.searchsorted(ids, own)
                query, *hits = shard.top(own, np.repeat(np.arange(len(own)), term.value_lengths().to_numpy()),
                                         term.flatten().to_numpy(), queries["idf"].flatten().to_numpy(), k, best.scores[places, -1])
                for at, *some in zip(*(np.split(x, np.flatnonzero(np.diff(query)) + 1) for x in (query, *hits)), strict=True):
                    if len(at):
                        best.add(places[at[0]], *some)
        for start in range(0, len(ids), 10_000):
            query, place = np.nonzero(best.scores[start:start + 10_000])
            query += start
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (ids[query], best.docs[query, place], best.scores[query, place]))),
                                             ["query_id", "doc_id", "score"])

    # Few tasks with many shards each: thresholds carry further, and the rows to merge don't grow with the shards.
    dealt = index.repartition(2 * spark.sparkContext.defaultParallelism)
    found = reduce(DataFrame.union, [
        dealt.mapInArrow(lambda batches, block=block: find(batches, block), "query_id long, doc_id long, score double")
        for block in range(blocks)])
    with one_row_at_a_time(spark):
        found = saved(found, "search-found")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
