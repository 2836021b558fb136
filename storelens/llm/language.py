"""Language identification by compression."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
BLOCK = 4096
PASSAGE = 256  # characters


def learn(docs: DataFrame, samples: int = 512, dictionary_bytes: int = 1 << 17, id_col: str = "doc_id",
          text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Build a compression dictionary for each language of the labelled ``docs``.

    It holds passages from at most ``samples`` documents, chosen by a hash. Each document gives one passage from anywhere in
    its text, then each a second one, and so on, until the dictionary has ``dictionary_bytes``. So a language with
    few documents learns from their whole texts. Documents without text or language teach nothing.
    """
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")) \
        .select(F.col(lang_col).alias("lang"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = known.select("lang", "key").withColumn("_n", turn).filter(F.col("_n") <= samples)
    cut = F.regexp_extract_all(F.lower("text"), F.lit(f"(?s).{{1,{PASSAGE}}}"), F.lit(0))
    mixed = F.array_sort(F.transform(cut, lambda passage, i: F.struct(F.xxhash64("key", i).alias("place"), passage.alias("passage"))))
    order = Window.partitionBy("lang").orderBy("turn", "key", "part.place")
    # The chosen keys, at most ``samples`` a language, go to the texts, which stay where they are.
    rows = known.join(F.broadcast(chosen), ["lang", "key"], "left_semi").select("lang", "key", F.posexplode(mixed).alias("turn", "part")) \
        .withColumn("_upto", F.sum(F.octet_length("part.passage")).over(order.rowsBetween(Window.unboundedPreceding, -1))) \
        .filter(F.coalesce("_upto", F.lit(0)) < dictionary_bytes).orderBy("lang", "turn", "key", "part.place") \
        .select("lang", "part.passage").collect()
    passages: dict[str, list[str]] = {}
    for row in rows:
        passages.setdefault(row["lang"], []).append(row["passage"])
    return {lang: "\n".join(x).encode()[:dictionary_bytes] for lang, x in sorted(passages.items())}


class Classifier:
    """Compares how well the dictionaries of several languages compress a text."""

    def __init__(self, dictionaries: dict[str, bytes], level: int):
        self.langs, self.compressors = list(dictionaries), []
        for content in dictionaries.values():
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=level)
            self.compressors.append(
                zstandard.ZstdCompressor(level=level, dict_data=words, write_content_size=False))

    def __call__(self, text: str | None) -> tuple[str, float]:
        if not self.langs or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = text.lower().encode(errors="replace")
        blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
        sizes = [sum(len(c.compress(b)) for b in blocks) for c in self.compressors]
        best = min(sizes)
        i = sizes.index(best)
        others = sizes[:i] + sizes[i + 1:]
        return self.langs[i], 1 - best / min(others) if others else 1.0


def identify(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.005, level: int = 6,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Name the language whose dictionary compresses each text best.

    The whole text is compressed in blocks, so that a dictionary also counts late in a
    long text. ``score`` is the part by which the best size is below the second
    best. ``accepted`` is false where it is under ``least_margin``. Texts that are null or have no
    letter get ``und``, score 0, and are not accepted; so do all if no language is known. Of
    languages that compress equally well, the first by name wins.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classify = Classifier(dictionaries, level)
        for frame in frames:
            found = [classify(text) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "lang_pred": [x[0] for x in found],
                                "score": [x[1] for x in found],
                                "accepted": [x[0] != UNKNOWN and x[1] >= least_margin for x in found]})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInPandas(run, "doc_id long, lang_pred string, score double, accepted boolean")


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.005,
                    level: int = 6, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, whose language :func:`identify` accepts."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = Classifier(dictionaries, level)
        for batch in batches:
            found = [classify(text.as_py()) for text in batch.column(at)]
            yield batch.filter(pa.array([x[0] != UNKNOWN and x[1] >= least_margin for x in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the corpus that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))
