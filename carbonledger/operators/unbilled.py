"""What usage without a bill may have emitted, judged by the most similar billed SKUs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonledger.functions import exact_sum, to_double
from carbonledger.functions.numeric import BILL_SCALE
from carbonledger.sources.sinks import materialize

SKU = ["provider", "sku_description"]
#: Descriptions are first compared where they may share half of their words, then a fifth, then any.
LEAST_SHARED = (0.5, 0.2, 0.0)


def description_words(description: Column) -> Column:
    """The distinct lower-cased words and numbers of a SKU text, sorted; codes in brackets don't count."""
    plain = F.lower(F.regexp_replace(description, r"\([^)]*\)", " "))
    return F.array_sort(F.array_distinct(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))))


def _rare_first(sets: DataFrame, frequency: DataFrame) -> DataFrame:
    """Sets of words with their words in order of frequency, ``ordered``."""
    words = sets.select("words", F.explode("words").alias("word")).join(frequency, "word")
    return words.groupBy("words").agg(F.sort_array(F.collect_list(F.struct("n_sets", "word")))["word"].alias("ordered"))


def _first_words(sets: DataFrame, share: float) -> DataFrame:
    """One row for each of the words by which a set can be found, given the least similarity.

    Two sets that share so much have a common word among these, their rarest ones.
    """
    size = F.size("words")
    count = size - F.ceil(size * F.lit(share)) + F.lit(1 if share else 0)
    return sets.select("words", F.explode(F.slice("ordered", F.lit(1), count.cast("int"))).alias("word"))


def most_similar(asked: DataFrame, known: DataFrame) -> DataFrame:
    """For each set in ``asked`` (words), the most similar ones of ``known`` (words, n, total).

    Returns words, similarity, and the sums of n and total over all known sets of that
    similarity: shared words / words in either. Sets that share no word with any are missing.
    Frequent words are looked up only for sets that have nothing closer.
    """
    spark = asked.sparkSession
    both = asked.select("words").unionByName(known.select("words")).distinct()
    frequency = both.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n_sets"))
    ordered = materialize(spark, _rare_first(both, frequency), "ordered-words")
    left = ordered.join(asked, "words", "left_semi")
    targets = materialize(spark, ordered.join(known, "words"), "known-words")
    found = []
    for share in LEAST_SHARED:
        pairs = _first_words(left, share).join(_first_words(targets, share).withColumnRenamed("words", "other"), "word")
        pairs = pairs.select("words", "other").distinct()
        similarity = F.size(F.array_intersect("words", "other")) / F.size(F.array_union("words", "other"))
        scored = pairs.withColumn("similarity", similarity).where(F.col("similarity") >= share)
        equal = scored.join(known.withColumnRenamed("words", "other"), "other").groupBy("words", "similarity").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        best = equal.groupBy("words").agg(F.max(F.struct("similarity", "n", "total")).alias("best")).select("words", "best.*")
        found.append(materialize(spark, best, "similar-words"))
        left = left.join(found[-1], "words", "left_anti")
    return reduce(DataFrame.unionByName, found)


def estimate_unbilled_co2(staged_usage: DataFrame, staged_bills: DataFrame) -> DataFrame:
    """One row per used SKU without a bill, priced like the most similar billed SKUs.

    These are the SKUs with the same description under another provider or, failing that, those
    whose descriptions share most words. A SKU like no other has no estimate.
    """
    billed = staged_bills.dropna(subset=SKU).groupBy(*SKU).agg(
        exact_sum("total_emissions_kgco2", BILL_SCALE).alias("total")
    )
    used = staged_usage.dropna(subset=SKU).groupBy(*SKU).agg(F.sum("usage_pct_of_total").alias("usage_pct_of_total"))
    unbilled = used.join(billed, SKU, "left_anti").withColumn("words", description_words(F.col("sku_description")))

    # Amounts are summed as decimals, so that no order of adding them changes the mean.
    sums = [F.count("*").alias("n"), F.sum("total").alias("total")]
    same = billed.groupBy("sku_description").agg(*sums).withColumn("similarity", F.lit(1.0))
    alike = most_similar(
        unbilled.join(same, "sku_description", "left_anti").select("words").where(F.size("words") > 0).distinct(),
        billed.select(description_words(F.col("sku_description")).alias("words"), "total").where(F.size("words") > 0)
        .groupBy("words").agg(*sums),
    )
    joined = unbilled.alias("u").join(same.alias("s"), "sku_description", "left").join(alike.alias("a"), "words", "left")

    def either(name: str) -> Column:
        return F.when(F.col("s.n").isNotNull(), F.col(f"s.{name}")).otherwise(F.col(f"a.{name}"))

    mean = to_double(either("total")) / either("n")
    return joined.select(
        "provider",
        "sku_description",
        F.coalesce(either("similarity"), F.lit(0.0)).alias("similarity"),
        F.coalesce(either("n"), F.lit(0)).cast("long").alias("similar_skus"),
        mean.alias("estimated_sku_co2_kg"),
        "usage_pct_of_total",
        (mean * F.col("usage_pct_of_total")).alias("estimated_co2_kg"),
    )
