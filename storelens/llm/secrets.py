"""Search for secrets in all versions of all files, scanning each content once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import saved


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``least`` are dropped.

    Raise ``version`` with each change, so that known contents are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
SPANS = "array<struct<start:bigint,end:bigint>>"


def find(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive), in characters, of a rule's matches, left to right."""
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    between = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(hits))
    found = F.aggregate(
        F.arrays_zip(between.alias("gap"), hits.alias("hit"), values.alias("value")),
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("at"),
            F.when(F.length(x["value"]) >= rule.least, F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(x["gap"])).alias("start"),
                (done["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("end")))))
            .otherwise(done["spans"]).alias("spans")))
    return F.when(text.rlike(rule.pattern), found["spans"]).otherwise(F.array().cast(SPANS))


def scan(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every version, and note in the ledger what has been scanned.

    ``ledger`` is the path of a Parquet table with one row per content (its
    SHA-256), rule and rule version, clean ones included; it is made if absent. Only
    pairs of content and rule version that it lacks are scanned, each content once
    however many versions hold it. Returns each version's id and ``spans``:
    kind, start and end (exclusive, in characters), by start and then in the
    order of the rules. A null text counts as empty.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    held = versions.select(F.col(id_col).alias("_id"), text.alias("_text"),
                           F.unhex(F.sha2(text, 256)).alias("blob"))
    addresses = saved(held.drop("_text"), "secret-blobs")
    pairs = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    schema = f"blob binary, kind string, version int, spans {SPANS}"
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)

    def noted() -> DataFrame:
        return spark.read.schema(schema).parquet(ledger)

    seen = noted().groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("_seen"))
    due = addresses.groupBy("blob").agg(F.min("_id").alias("_one")).join(seen, "blob", "left") \
        .select(F.col("blob").alias("_blob"), "_one",
                F.array_except(pairs, F.coalesce("_seen", F.array().cast("array<struct<kind:string,version:int>>")))
                .alias("_due")).filter(F.size("_due") > 0)
    todo = held.join(due.hint("shuffle_hash"),
                     (F.col("blob") == F.col("_blob")) & F.col("_id").eqNullSafe(F.col("_one")))
    results = F.array(*[F.struct(
        F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
        F.when(F.array_contains(F.col("_due")["kind"], r.kind), find(F.col("_text"), r)).alias("spans"))
        for r in rules])
    todo.select("blob", F.inline(results)).filter("spans is not null") \
        .write.mode("append").option("compression", "zstd").parquet(ledger)

    order = {r.kind: i for i, r in enumerate(rules)}
    current = F.array_contains(pairs, F.struct("kind", "version"))
    findings = noted().filter(current & (F.size("spans") > 0)) \
        .select("blob", F.element_at(F.create_map(*[F.lit(x) for p in order.items() for x in p]), F.col("kind"))
                .alias("rule"), "kind", F.explode("spans").alias("span")) \
        .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct(
            "span.start", "rule", "span.end", "kind"))).alias("spans"))
    spans = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                    s["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return addresses.join(findings, "blob", "left") \
        .select(F.col("_id").alias(id_col), F.coalesce(spans, none).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each found secret replaced by its kind in angle brackets."""
    done = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")),
        lambda x, s: F.when(s["start"] < x["at"], F.struct(F.greatest(x["at"], s["end"]).alias("at"),
                                                           x["out"].alias("out")))
        .otherwise(F.struct(s["end"].alias("at"), F.concat(
            x["out"], F.substring(text, (x["at"] + 1).cast("int"), (s["start"] - x["at"]).cast("int")),
            F.lit("<"), s["kind"], F.lit(">")).alias("out"))))
    rest = F.substring(text, (done["at"] + 1).cast("int"), F.length(text))
    return F.when(F.size(spans) > 0, F.concat(done["out"], rest)).otherwise(text)
