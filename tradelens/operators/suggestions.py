"""HS codes suggested from descriptions of goods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions import null_if_token

# Rulings that each code is taken to have of words spread like in all rulings.
SMOOTHING = 1.0
# A word points to a code if it is this many times as frequent there as elsewhere.
LEAST_LIFT = 2.0


def _words(description: Column) -> Column:
    """Distinct words, whatever their case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.upper(description)), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))


def code_evidence(rulings: DataFrame) -> DataFrame:
    """What each word says for the codes that it points to: ``word``, ``hs_code``,
    the code's ``prior`` and ``points``, the logarithm of how much likelier the word
    is under that code. Words spread evenly over the codes point to few or none."""
    total = rulings.count()
    codes = rulings.groupBy("hs_code").agg(F.count("*").alias("rulings"))
    together = rulings.select("hs_code", F.explode(_words(F.col("goods_description"))).alias("word")).groupBy("word", "hs_code").agg(F.count("*").alias("both"))
    words = together.groupBy("word").agg(F.sum("both").alias("uses"))
    lift = (F.col("both") * total / F.col("uses") + SMOOTHING) / (F.col("rulings") + SMOOTHING)
    evidence = together.join(words, "word").join(codes, "hs_code").where(lift >= LEAST_LIFT)
    return evidence.select("word", "hs_code", (F.col("rulings") / total).alias("prior"), F.log(lift).alias("points"))


def hs_code_suggestion(rulings: DataFrame, product_specs: DataFrame, product_master: DataFrame) -> DataFrame:
    """The likeliest HS code of every product by naive Bayes over the words of its
    description, with its probability, next to the code on file.

    A description of unknown words gets the most frequent code, at that code's share
    of all rulings; one without a letter gets none.
    """
    rulings = rulings.where("hs_code IS NOT NULL")
    usual = rulings.groupBy("hs_code").agg(F.count("*").alias("rulings")).orderBy(F.desc("rulings"), "hs_code").limit(1).first()
    usual_code, usual_share = (usual["hs_code"], usual["rulings"] / rulings.count()) if usual else (None, None)

    described = product_specs.where(F.col("description").rlike(r"\p{L}"))
    pointed = described.select("material_code", F.explode(_words(F.col("description"))).alias("word")).join(code_evidence(rulings), "word")
    scores = pointed.groupBy("material_code", "hs_code").agg(F.first("prior").alias("prior"), F.sum("points").alias("points"))
    # Rounded, so that the order of the sum decides no tie.
    score = F.round(F.col("points") + F.log("prior"), 9)
    # An entry per code that some word points to: at most the codes of the tariff.
    ranked = scores.groupBy("material_code").agg(
        F.max(F.struct(score.alias("score"), "hs_code")).alias("best"), F.collect_list(score).alias("scores"), F.sum("prior").alias("covered")
    )
    best = F.col("best.score")
    others = F.greatest(1 - F.col("covered"), F.lit(0.0)) * F.exp(-best)
    certainty = 1 / (F.aggregate(F.array_sort("scores"), F.lit(0.0), lambda a, s: a + F.exp(s - best)) + others)
    ranked = ranked.select("material_code", F.col("best.hs_code").alias("code"), certainty.alias("certainty"))

    has_letter = F.col("description").rlike(r"\p{L}")
    on_file = product_master.select("material_code", null_if_token("commodity_code_hs").alias("current_hs_code"))
    return product_specs.join(ranked, "material_code", "left").join(on_file, "material_code", "left").select(
        "material_code",
        F.when(has_letter, F.coalesce("code", F.lit(usual_code).cast("string"))).alias("suggested_hs_code"),
        F.when(has_letter, F.coalesce("certainty", F.lit(usual_share).cast("double"))).alias("confidence"),
        "current_hs_code",
    )
