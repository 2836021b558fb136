"""Themes of survey comments, the same ones in every language.

A few word beginnings per theme and language start the search. Words that mostly stand next to those of one theme
are learnt from all comments and then point to it as well, so that a theme also finds comments that phrase
it in other words. The language column, often null or wrong, isn't used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.columns import ratio
from storelens.functions.text import WORD_PATTERN, fold_udf
from storelens.sources.raw import Tables

# Beginnings of words in English, German, Polish and French, in lower case without accents.
THEMES = {
    "availability": "shelves shelf stock sold regal ausverkauft połk polk brakuj rayon rupture",
    "checkout": "checkout scanner coupon kasse kassen kasa kasy kupon caisse",
    "freshness": "fresh bread frisch brot swiez chleb pain frais",
    "layout": "layout selection auswahl sortiment wybor układ choix agencement",
    "packaging": "bag bags packag tute tuten verpack torb reklamow sac emballage",
    "parking": "parking carpark parkplatz stationnement",
    "prices": "price expensive preis teuer ceny cena drog prix cher",
    "staff": "staff rude friendly personal freundlich unfreundlich obsług obslug personnel vendeu",
    "waiting": "queue waiting schlange warte kolejk czeka attente",
}
NEAR = 2  # words on each side


def _seed(word: Column) -> Column:
    """The theme whose word beginnings fit, or null."""
    return F.coalesce(*[F.when(word.rlike(f"^({'|'.join(starts.split())})"), theme) for theme, starts in THEMES.items()])


def _words(feedback: DataFrame) -> DataFrame:
    found = F.regexp_extract_all(fold_udf("comment"), F.lit(WORD_PATTERN), F.lit(0))
    return feedback.filter(F.col("comment").isNotNull()).select("response_id", "store_id", "score", found.alias("words"))


def theme_words(feedback: DataFrame, least: int = 5, share: float = 0.7) -> DataFrame:
    """Learn which words belong to a theme: ``word``, ``theme`` and ``n``, how often the word occurs.

    A word of four letters or more belongs to a theme if it occurs at least ``least`` times and, in at least ``share`` of
    these, within two words of the theme's own. A word to which that applies for several themes belongs to the one it is nearest to most often.
    """
    def around(word: Column, i: Column) -> Column:
        first = F.greatest(i - NEAR, F.lit(0))
        near = F.array_distinct(F.filter(F.slice("themes", first + 1, i + NEAR - first + 1), lambda t: t.isNotNull()))
        return F.struct(word.alias("word"), near.alias("near"))

    each = _words(feedback).withColumn("themes", F.transform("words", _seed)) \
        .select(F.inline(F.transform("words", around)))
    counts = each.select("word", F.explode(F.concat("near", F.array(F.lit("")))).alias("theme")) \
        .groupBy("word", "theme").agg(F.count(F.lit(1)).alias("times"))
    w = Window.partitionBy("word")
    total = F.max(F.when(F.col("theme") == "", F.col("times"))).over(w)
    best = F.row_number().over(w.orderBy(F.col("theme") == "", F.desc("times"), "theme"))
    return counts.withColumn("n", total).withColumn("_best", best) \
        .filter((F.length("word") > 3) & (F.col("_best") == 1) & (F.col("theme") != "")) \
        .filter((F.col("n") >= least) & (F.col("times") >= share * F.col("n"))) \
        .select("word", "theme", "n")


def comment_themes_from(feedback: DataFrame, learnt: DataFrame) -> DataFrame:
    """Per store and theme: comments about it, their share of the store's comments and their mean score.

    A comment can have several themes, and counts once for each. Comments without a score count, but not in the mean.
    """
    each = _words(feedback).select("response_id", "store_id", "score", F.explode_outer(F.array_distinct("words")).alias("word"))
    themed = each.join(learnt.select("word", F.col("theme").alias("_learnt")), "word", "left") \
        .groupBy("response_id", "store_id", "score") \
        .agg(F.array_distinct(F.concat(F.collect_set(_seed(F.col("word"))), F.collect_set("_learnt"))).alias("themes"))
    # The row without a theme counts the store's comments.
    per = themed.select("store_id", "score", F.explode(F.concat("themes", F.array(F.lit("")))).alias("theme")) \
        .groupBy("store_id", "theme").agg(F.count(F.lit(1)).alias("comments"), F.avg("score").alias("mean_score"))
    total = F.max(F.when(F.col("theme") == "", F.col("comments"))).over(Window.partitionBy("store_id"))
    return per.withColumn("share", ratio("comments", total)).filter("theme != ''") \
        .select("store_id", "theme", "comments", "share", "mean_score")


def comment_themes(spark: SparkSession, root: str) -> DataFrame:
    """What survey comments are about, in any language, with frequency and mean score per store."""
    feedback = Tables(spark, root).feedback
    return comment_themes_from(feedback, theme_words(feedback))
