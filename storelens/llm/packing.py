"""Packing of documents into training sequences by minimum bin slack."""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.tokens import encoder

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_ARROW = pa.schema([(n, pa.int64()) for n in
                    ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")]
                   + [("ids", pa.binary())])


def best_fill(counts: dict[int, int], lengths: list[int], capacity: int) -> Counter:
    """Choose the multiset of lengths that fills one window closest to its capacity.

    ``lengths`` are the distinct lengths left, ascending, and ``counts`` how
    often each is left. The longest one is placed first, so none is left behind
    for ever. Bit i of ``reach`` says whether the chosen lengths can add up to i;
    copies of a length enter in powers of two. The sets before each step
    give the counts back.
    """
    first = lengths[-1]
    room = capacity - first
    mask = (1 << capacity + 1) - 1
    reach, steps = 1 << first, []
    for length in reversed(lengths[:bisect_right(lengths, room)]):
        left, take = min(counts[length] - (length == first), room // length), 1
        while left > 0:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & mask
            left, take = left - take, take * 2
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, Counter({first: 1})
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


class Packer:
    """Fills windows of ``capacity`` ids from a stream of documents.

    Whole windows of a long document stand alone. What is left of each document
    waits in a pool, from which windows are filled once it holds ``pool`` ids.
    If no choice fills a window exactly, the longest waiting piece is cut.
    """

    def __init__(self, capacity: int, pool: int, first_id: int):
        self.capacity, self.limit, self.next_id = capacity, pool, first_id
        self.waiting: dict[int, list] = defaultdict(list)
        self.counts: dict[int, int] = defaultdict(int)
        self.lengths: list[int] = []
        self.total = 0

    def put(self, piece: tuple) -> None:
        length = len(piece[2]) // 4
        if not self.counts[length]:
            insort(self.lengths, length)
        self.waiting[length].append(piece)
        self.counts[length] += 1
        self.total += length

    def take(self, length: int) -> tuple:
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]
        self.total -= length
        return self.waiting[length].pop()

    def rows(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            length = len(ids) // 4
            yield doc_id, start, length, doc_tokens, self.next_id, offset, ids
            offset += length
        self.next_id += 1

    def window(self) -> list[tuple]:
        chosen = best_fill(self.counts, self.lengths, self.capacity)
        pieces = [self.take(length) for length, n in chosen.items() for _ in range(n)]
        slack = self.capacity - sum(length * n for length, n in chosen.items())
        if slack and self.lengths:
            doc_id, start, ids, doc_tokens = self.take(self.lengths[-1])
            pieces.append((doc_id, start, ids[:4 * slack], doc_tokens))
            self.put((doc_id, start + slack, ids[4 * slack:], doc_tokens))
        return pieces

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        n, step = len(ids) // 4, self.capacity
        full = n - n % step
        for start in range(0, full, step):
            yield from self.rows([(doc_id, start, ids[4 * start:4 * (start + step)], n)])
        if full < n:
            self.put((doc_id, full, ids[4 * full:], n))
        if self.total > self.limit:
            while self.total > self.limit // 2:
                yield from self.rows(self.window())

    def close(self) -> Iterator[tuple]:
        while self.total >= self.capacity:
            yield from self.rows(self.window())
        rest = [self.take(n) for n in list(self.lengths) for _ in range(self.counts[n])]
        left = sum(len(p[2]) // 4 for p in rest)
        while left:
            room = 1 << left.bit_length() - 1
            left -= room
            pieces = []
            while room:
                doc_id, start, ids, n = rest.pop()
                cut = min(room, len(ids) // 4)
                pieces.append((doc_id, start, ids[:4 * cut], n))
                if cut < len(ids) // 4:
                    rest.append((doc_id, start + cut, ids[4 * cut:], n))
                room -= cut
            yield from self.rows(pieces)


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048,
         pool: int = 1 << 20, id_col: str = "doc_id", text_col: str = "text", words: int = 1_000_000) -> DataFrame:
    """Cut and pack the token ids of all documents into sequences.

    Each document is its text's ids and then ``end_id``; a null text counts as
    empty. One row per piece: where it starts in its document, the
    sequence and offset it goes to, and its ids as little-endian unsigned 32-bit
    integers. Every id is in exactly one piece. Each input partition is
    packed by itself as a stream: nothing is shuffled, and a task holds ``pool``
    waiting ids and the ids of ``words`` distinct words at most, besides the document at hand. All sequences are full,
    except that the last few of a partition have powers of two as lengths, so
    none needs padding. Rows with a null or repeated id are packed like others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer, words), array("I", [end_id]).tobytes()
        packer = Packer(capacity, pool, TaskContext.get().partitionId() << 40)
        out: list[tuple] = []

        def full() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*out), _ARROW, strict=True)], schema=_ARROW)
            out.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                out.extend(packer.add(doc_id, encode(text.as_py()) + end))
                if len(out) >= 4096:
                    yield full()
        out.extend(packer.close())
        if out:
            yield full()

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, PIECES)
