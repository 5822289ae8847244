"""Lead scoring: channel-weighted engagement per contact, scaled and tiered.

A row of ``contact_activity`` weighs its score by the weight of its event
(trimmed of surrounding white space, matched case-sensitively against
``event_weights``; 2.0 when null, empty or unknown).  Totals are summed as
exact decimals, min-max scaled to 0..100, rounded half to even, and cut into
tiers at the exact, linearly interpolated quartiles of the rounded scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import tables
from tessera.functions.scoring import (
    FALLBACK_WEIGHT,
    SCORE_DECIMAL,
    TIERS,
    TOTAL_DECIMAL,
    WEIGHT_DECIMAL,
    clean_event,
    quartile_tier,
    round_half_even_ratio,
)
from tessera.operators.joins import broadcast_if_small
from tessera.sources.writers import saved, write_lines


def weighted_activity(activity: DataFrame, weights: DataFrame) -> DataFrame:
    """Rows with a score, each with its weight and exact ``weighted`` decimal."""
    w = broadcast_if_small(weights.select(F.col("event").alias("_event"), F.col("weight")))
    return (
        activity.where(F.col("score").isNotNull())
        .withColumn("_event", clean_event("event"))
        .join(w, "_event", "left")
        .withColumn("weight", F.coalesce("weight", F.lit(FALLBACK_WEIGHT)))
        .withColumn("weighted", F.col("score").cast(SCORE_DECIMAL) * F.col("weight").cast(WEIGHT_DECIMAL))
        .drop("_event")
    )


def contact_totals(activity: DataFrame, weights: DataFrame) -> DataFrame:
    """``(contact_id, events, total_exact)`` with the exact decimal total."""
    return (weighted_activity(activity, weights).groupBy("contact_id")
            .agg(F.count("*").alias("events"), F.sum("weighted").cast(TOTAL_DECIMAL).alias("total_exact")))


def contact_weighted_totals(activity: DataFrame, weights: DataFrame) -> DataFrame:
    return contact_totals(activity, weights).select(
        "contact_id", F.col("events").cast("bigint"), F.col("total_exact").cast("double").alias("total"))


def scaled_scores(activity: DataFrame, weights: DataFrame) -> DataFrame:
    """Per contact: exact total and the rounded 0..100 score; plus the global lo and hi.

    The global bounds are a one-row aggregate joined back to every contact;
    Spark reuses the totals' shuffle for both uses.
    """
    totals = contact_totals(activity, weights)
    bounds = totals.agg(F.min("total_exact").alias("lo"), F.max("total_exact").alias("hi"),
                        F.count("*").alias("contacts"))
    num = ((F.col("total_exact") - F.col("lo")) * 100)
    den = F.col("hi") - F.col("lo")
    return (
        totals.crossJoin(bounds)
        .withColumn("_num", num).withColumn("_den", den)
        .withColumn("score", F.when(F.col("_den") == 0, F.lit(0).cast("bigint"))
                    .otherwise(round_half_even_ratio("_num", "_den")))
        .drop("_num", "_den")
    )


def _quartiles(scored: DataFrame) -> DataFrame:
    q = F.percentile(F.col("score").cast("double"), [0.25, 0.5, 0.75])
    return scored.agg(q.alias("_q"), F.first("lo").alias("lo"), F.first("hi").alias("hi"),
                      F.count("*").alias("contacts")).select(
        "contacts", "lo", "hi", *[F.col("_q")[i].alias(f"q{i + 1}") for i in range(3)])


def lead_score_quartiles(activity: DataFrame, weights: DataFrame) -> DataFrame:
    """One row: scored contacts, lowest and highest totals, and the score quartiles."""
    return _quartiles(scaled_scores(activity, weights)).select(
        F.col("contacts").cast("bigint"), F.col("lo").cast("double"), F.col("hi").cast("double"),
        "q1", "q2", "q3")


def lead_scores(activity: DataFrame, weights: DataFrame) -> DataFrame:
    """``(contact_id, tier, score)`` for every contact with a scored row."""
    scored = scaled_scores(activity, weights)
    quart = _quartiles(scored).select("q1", "q2", "q3")
    return scored.crossJoin(quart).select(
        "contact_id", quartile_tier(F.col("score"), F.col("q1"), F.col("q2"), F.col("q3")).alias("tier"), "score")


def lead_tier_counts(activity: DataFrame, weights: DataFrame) -> DataFrame:
    """Contacts per tier, all four tiers present."""
    counts = lead_scores(activity, weights).groupBy("tier").agg(F.count("*").alias("n"))
    spark = activity.sparkSession
    all_tiers = spark.range(1).select(F.explode(F.array(*[F.lit(t) for t in TIERS])).alias("tier"))
    return all_tiers.join(counts, "tier", "left").select(
        "tier", F.coalesce("n", F.lit(0)).cast("bigint").alias("contacts"))


def write_lead_scores(scores: DataFrame, path: str) -> None:
    """Lines ``contact_id, tier, score`` into an output folder."""
    write_lines(scores, F.concat_ws(", ", F.col("contact_id").cast("string"), "tier",
                                    F.col("score").cast("string")), path)


def _load(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.load(spark, folder, "contact_activity"), tables.load(spark, folder, "event_weights")


def run_lead_scores(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    result = lead_scores(*_load(spark, folder))
    return saved(result, write_lead_scores, out)


def run_contact_weighted_totals(spark: SparkSession, folder: str) -> DataFrame:
    return contact_weighted_totals(*_load(spark, folder))


def run_lead_score_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return lead_score_quartiles(*_load(spark, folder))


def run_lead_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    return lead_tier_counts(*_load(spark, folder))


# Reference SQL (DuckDB).  Scores are rounded with integer arithmetic on the
# exact decimal totals scaled to whole units of 1e-8.
_SCORED = """weighted AS (
  SELECT a.contact_id,
         CAST(a.score AS DECIMAL(20,4)) * CAST(coalesce(w.weight, 2.0) AS DECIMAL(12,4)) AS weighted
  FROM contact_activity a
  LEFT JOIN event_weights w ON w.event = trim(a.event, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))
  WHERE a.score IS NOT NULL
), totals AS (
  SELECT contact_id, count(*) AS events, CAST(sum(weighted) AS DECIMAL(30,8)) AS total FROM weighted GROUP BY contact_id
), units AS (
  SELECT contact_id, total, CAST(total * 100000000 AS HUGEINT) AS t,
         CAST(min(total) OVER () * 100000000 AS HUGEINT) AS lo_u, CAST(max(total) OVER () * 100000000 AS HUGEINT) AS hi_u
  FROM totals
), scored AS (
  SELECT contact_id, total,
         CASE WHEN hi_u = lo_u THEN 0 ELSE
           (100 * (t - lo_u)) // (hi_u - lo_u)
           + CASE WHEN 2 * ((100 * (t - lo_u)) % (hi_u - lo_u)) > (hi_u - lo_u) THEN 1
                  WHEN 2 * ((100 * (t - lo_u)) % (hi_u - lo_u)) = (hi_u - lo_u)
                       AND ((100 * (t - lo_u)) // (hi_u - lo_u)) % 2 = 1 THEN 1 ELSE 0 END
         END AS score
  FROM units
), quart AS (
  SELECT quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS q2, quantile_cont(score, 0.75) AS q3,
         count(*) AS contacts, min(total) AS lo, max(total) AS hi
  FROM scored
), tiered AS (
  SELECT s.contact_id,
         CASE WHEN s.score <= q.q1 THEN 'bronze' WHEN s.score <= q.q2 THEN 'silver'
              WHEN s.score <= q.q3 THEN 'gold' ELSE 'platinum' END AS tier,
         CAST(s.score AS BIGINT) AS score
  FROM scored s, quart q
)"""

LEAD_SCORES_SQL = "WITH " + _SCORED + "\nSELECT contact_id, tier, score FROM tiered"

CONTACT_WEIGHTED_TOTALS_SQL = "WITH " + _SCORED + """
SELECT contact_id, CAST(events AS BIGINT) AS events, CAST(total AS DOUBLE) AS total FROM totals"""

LEAD_SCORE_QUARTILES_SQL = "WITH " + _SCORED + """
SELECT CAST(contacts AS BIGINT) AS contacts, CAST(lo AS DOUBLE) AS lo, CAST(hi AS DOUBLE) AS hi,
       CAST(q1 AS DOUBLE) AS q1, CAST(q2 AS DOUBLE) AS q2, CAST(q3 AS DOUBLE) AS q3 FROM quart"""

LEAD_TIER_COUNTS_SQL = "WITH " + _SCORED + """
SELECT t.tier, CAST(count(x.contact_id) AS BIGINT) AS contacts
FROM (VALUES ('bronze'), ('silver'), ('gold'), ('platinum')) t(tier) LEFT JOIN tiered x ON x.tier = t.tier
GROUP BY t.tier"""
