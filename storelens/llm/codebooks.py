"""Product quantisation: vectors as one codebook entry for each of their parts, in whole numbers.

Codebooks are learnt by Lloyd's rounds over parts that live with their entry. The parts of all vectors are
dealt out by (position, entry, salt) once. In each round the tasks that hold an entry's members add them up, which
gives the new entry, and only members that now lie nearer to another entry are shuffled to it; the others stay
where they are. The salt spreads the members of an entry that very many vectors share.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import saved

SALTS = 64
LIMIT = 1 << 26  # whole numbers beyond this count as this, so that no distance exceeds 64 bits
MEMBERS = "position int, entry int, salt int, members binary, moved boolean"


def finite(vector: Column) -> Column:
    """Whether a vector is not null and has neither null nor non-finite components."""
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))), F.lit(False))


def _whole(vectors: pa.ListArray, parts: int, scale: int) -> np.ndarray:
    """Vectors of one length as whole numbers: an array by position, vector and component."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    x = np.clip(np.floor(x * scale), -LIMIT, LIMIT).astype(np.int64)
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % parts)))
    return np.ascontiguousarray(x.reshape(len(x), parts, -1).swapaxes(0, 1))


def _nearest(members: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each member, the first one of equals, and its squared distance."""
    far = (book * book).sum(1) - 2 * (members @ book.T)
    entry = far.argmin(1)
    return entry, far[np.arange(len(members)), entry] + (members * members).sum(1)


def _by_entry(members: np.ndarray, entry: np.ndarray) -> Iterator[tuple[int, bytes]]:
    order = np.argsort(entry, kind="stable")
    found, start = np.unique(entry[order], return_index=True)
    for k, rows in zip(found.tolist(), np.split(order, start[1:]), strict=False):
        yield k, members[rows].astype("<i4").tobytes()


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = ["position", "entry", "salt", "members", "moved"]
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.bool_()]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)


def _dealt(members: DataFrame) -> DataFrame:
    """Send members to the tasks of their entries."""
    n = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return saved(members.repartition(n, "position", "entry", "salt"), "codebook-members")


def _settle(vectors: DataFrame, books: np.ndarray, scale: int) -> DataFrame:
    """All parts of all vectors, with their nearest entries. Parts of one entry share a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId() % SALTS
        for batch in batches:
            whole = _whole(batch.column(0), len(books), scale)
            yield _rows([(i, k, salt, part, True) for i, members in enumerate(whole)
                         for k, part in _by_entry(members, _nearest(members, books[i])[0])])

    return vectors.mapInArrow(run, MEMBERS)


def _move(resident: DataFrame, books: np.ndarray) -> DataFrame:
    """Members after a round: ``moved`` marks those that have a new entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, old, salt, part in zip(*(c.to_pylist() for c in batch.columns[:4]), strict=True):
                members = np.frombuffer(part, "<i4").reshape(-1, books.shape[2]).astype(np.int64)
                rows += [(i, k, salt, part, k != old) for k, part in _by_entry(members, _nearest(members, books[i])[0])]
            yield _rows(rows)

    return resident.mapInArrow(run, MEMBERS)


def _updated(resident: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's mean member, rounded down. Entries without members stay.

    Every task sends one sum for each entry it holds, and the driver gets as many numbers as the codebooks have.
    """
    width = books.shape[2]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = defaultdict(lambda: np.zeros(width + 1, np.int64))
        for batch in batches:
            for i, k, part in zip(*(batch.column(c).to_pylist() for c in ("position", "entry", "members")), strict=True):
                members = np.frombuffer(part, "<i4").reshape(-1, width)
                sums[i, k] += np.append(members.sum(0, dtype=np.int64), len(members))
        yield pa.RecordBatch.from_arrays([
            pa.array([i for i, _ in sums], pa.int32()), pa.array([k for _, k in sums], pa.int32()),
            pa.array([s.tolist() for s in sums.values()], pa.list_(pa.int64()))], ["position", "entry", "sums"])

    total = resident.mapInArrow(add, "position int, entry int, sums array<long>") \
        .select("position", "entry", F.posexplode("sums").alias("at", "value")) \
        .groupBy("position", "entry", "at").agg(F.sum("value").alias("value")).toPandas()
    sums = np.zeros((*books.shape[:2], width + 1), np.int64)
    sums[total["position"], total["entry"], total["at"]] = total["value"]
    count = sums[..., width:]
    return np.where(count > 0, sums[..., :width] // np.maximum(count, 1), books)


def learn(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
          id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """Learn a codebook for each of the ``parts`` equal parts of the vectors, from all of them.

    A component counts as ``floor(scale * x)``. Codebooks start with the vectors of the smallest ids, null ids last
    (equal ids by their vectors), and have fewer entries if there are fewer vectors. Returns whole numbers by position,
    entry and component. Vectors that aren't :func:`finite`, or differ in length from the first one, take no
    part; lengths that can't be cut evenly are filled up with zeros.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("v")).filter(finite(F.col("v")))
    first = [r[0] for r in rows.orderBy(F.asc_nulls_last("id"), "v").limit(entries).select("v").collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    first = [v for v in first if len(v) == len(first[0])]
    books = _whole(pa.array(first, pa.list_(pa.float32())), parts, scale)
    same = rows.filter(F.size("v") == len(first[0])).select("v")
    resident = _dealt(_settle(same, books, scale)) if rounds else None
    for i in range(rounds):
        if i:
            checked = saved(_move(resident, books), "codebook-checked", "moved")
            resident = checked.filter("not moved").union(_dealt(checked.filter("moved")))
        books = _updated(resident, books)
    return books


def encoder(books: np.ndarray, scale: int = 256) -> Callable[[Column], Column]:
    """A function of a vector column that gives ``code``, a byte for each part's nearest entry, and ``error``.

    The error is the sum of the parts' squared distances. Vectors must be finite; null ones, and those of another length than
    the codebooks', get nulls.
    """
    parts, entries, width = books.shape
    if entries > 256:
        raise ValueError("a code has one byte for each part, so codebooks can have 256 entries at most")

    @F.arrow_udf("code binary, error long")
    def encode(vectors: pa.Array) -> pa.Array:
        sizes = np.array([-1 if n is None else n for n in pc.list_value_length(vectors).to_pylist()], np.int64)
        fits = (sizes + -sizes % parts == parts * width) & (sizes >= 0) & (entries > 0)
        at = np.flatnonzero(fits)
        code, error = [None] * len(vectors), np.zeros(len(vectors), np.int64)
        for size in np.unique(sizes[at]):
            rows = at[sizes[at] == size]
            found = [_nearest(members, book) for members, book in
                     zip(_whole(vectors.take(pa.array(rows)), parts, scale), books, strict=True)]
            error[rows] = np.sum([far for _, far in found], 0)
            for row, entry in zip(rows, np.stack([k for k, _ in found], 1).astype(np.uint8), strict=True):
                code[row] = entry.tobytes()
        return pa.StructArray.from_arrays([pa.array(code, pa.binary()), pa.array(error, mask=~fits)], ["code", "error"])

    return encode
