"""The corpus jobs with their production settings, over the tables of a folder.

Each function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import (codebooks, language, mixing, near_copies, neighbours, packing, quality, repeats, search,
                           secrets, token_files, url_filter)
from storelens.llm.common import documents, new_path, saved
from storelens.llm.url_labels import url_labels

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
             ("net/fr/", "block")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    pieces = packing.pack(documents(spark, root), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and report what they hold for each document."""
    files = token_files.write_token_files(documents(spark, root), new_path(spark, "tokens"),
                                          tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_digests(files)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document."""
    return mixing.mix(documents(spark, root)).drop("source")


def secret_spans(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Where credentials stand in each document, and a fingerprint of the main kinds.

    Name the folder of a lasting ``ledger`` to scan only texts that it doesn't know yet.
    """
    found = secrets.scan(documents(spark, root), ledger or new_path(spark, "secret-ledger"))
    main = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(told(main), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learnt from three quarters of the labelled ones."""
    docs = documents(spark, root)
    out = language.held_out(F.col("doc_id"), 4, 2)
    found = language.identify(docs, language.learn(docs.filter(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score", "accepted")


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of copies and near copies that each document belongs to."""
    return near_copies.near_copies(documents(spark, root))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good each document is, learnt from four fifths of the labelled ones."""
    out = language.held_out(F.col("doc_id"), 5, 0)
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~out).select("doc_id", F.col("quality").alias("label"))
    return quality.score(documents(spark, root), labels) \
        .select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that stand earlier in the corpus."""
    left = repeats.remove_repeats(documents(spark, root))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def related_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match every fiftieth one best by BM25."""
    return search.search(documents(spark, root), F.col("doc_id") % 50 == 0)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which web pages to allow or block, by their addresses."""
    model = url_filter.learn(spark.createDataFrame(url_labels(), "url string, label int").coalesce(1))
    return url_filter.judge(spark.read.parquet(f"{root}/pages.parquet"), model, URL_RULES)


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings as 16 codebook entries each, with the error that this costs every vector and label."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    books = codebooks.learn(vectors)
    code = codebooks.encoder(books)(F.col("embedding").cast("array<float>")).alias("_code")
    codes = saved(vectors.filter(codebooks.finite(F.col("embedding"))).select("vec_id", "label", code)
                  .select("vec_id", "label", F.lower(F.hex("_code.code")).alias("code"), "_code.error"), "vector-codes")
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))) \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
