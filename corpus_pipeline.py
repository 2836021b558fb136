"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents so far and the folder of the
tables. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import language, mixing, near_copies, packing, secrets
from storelens.llm.common import documents, new_path, saved
from storelens.llm.queries import tokenizer_file


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language.keep_identified(docs, language.learn(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of copies and near copies, the one with the smallest id.

    Documents without an id stay, unless their text repeats exactly. Texts that share an id are versions of
    one document: all stay or go together.
    """
    copies = near_copies.near_copies(docs).filter("doc_id != class_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").withColumn("_content", F.sha2("text", 256)) \
        .dropDuplicates(["doc_id", "_content"]).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace each secret in the texts by its kind, as in ``<hex>``."""
    content = F.sha2("text", 256)
    found = secrets.scan(docs.select(content.alias("_text_id"), "text"), new_path(spark, "secret-ledger"), id_col="_text_id") \
        .filter(F.size("spans") > 0).dropDuplicates(["_text_id"]).withColumnRenamed("spans", "_secret_spans")
    text = F.when(F.col("_secret_spans").isNotNull(), secrets.masked(F.col("text"), F.col("_secret_spans"))) \
        .otherwise(F.col("text"))
    return docs.join(found, content == F.col("_text_id"), "left") \
        .withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    copies = mixing.mix(docs.select(key.alias("_key"), "source", "text"), id_col="_key").filter("copies > 0") \
        .groupBy(F.col("doc_id").alias("_key")).agg(F.max("copies").alias("_copies"))
    return docs.join(copies, key == F.col("_key")) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut and pack the documents' token ids into sequences of 2048.

    Executors still hold memory from the stages before, so tasks remember fewer words than they could.
    """
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, words=200_000)


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table of documents; each one's result is saved for the next."""
    docs = documents(spark, root)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
