"""Scoring expressions: channel weights, exact rounding and tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a delivered event name.
WHITESPACE = " \t\n\r\f\u000b"

# Weight of an event that is null, empty or not in the weights table.
FALLBACK_WEIGHT = 2.0

# Exact decimal types for scores, weights and their sums.
SCORE_DECIMAL = "decimal(20,4)"
WEIGHT_DECIMAL = "decimal(12,4)"
TOTAL_DECIMAL = "decimal(30,8)"

TIERS = ("bronze", "silver", "gold", "platinum")


def clean_event(event: Column | str) -> Column:
    return F.btrim(F.col(event) if isinstance(event, str) else event, F.lit(WHITESPACE))


def round_half_even_ratio(num: str, den: str) -> Column:
    """``num / den`` rounded to an integer, halves to even, for ``0 <= num`` and ``den > 0``.

    Works on exact decimals: the integral quotient and the remainder decide
    the rounding, so no floating error can move a value across a half.  The
    quotient must fit in three digits (true for scores on 0..100).
    """
    q = F.expr(f"{num} div {den}")
    r = F.col(num) - q.cast("decimal(3,0)") * F.col(den)
    twice = r * 2
    up = (twice > F.col(den)) | ((twice == F.col(den)) & (q % 2 == 1))
    return (q + F.when(up, 1).otherwise(0)).cast("bigint")


def quartile_tier(score: Column, q1: Column, q2: Column, q3: Column) -> Column:
    """bronze <= q1 < silver <= q2 < gold <= q3 < platinum."""
    return (F.when(score <= q1, TIERS[0]).when(score <= q2, TIERS[1])
            .when(score <= q3, TIERS[2]).otherwise(TIERS[3]))
