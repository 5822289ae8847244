"""Influence in a directed graph: the share of visits of a walker who follows links and sometimes jumps anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import BROADCAST_ROWS
from tessera.operators.lineage import materialize


def influence(users: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 2e-4) -> DataFrame:
    """``user_id`` and ``score`` of all ``users``, each within a share of ``tolerance`` of its exact value.

    ``links (user_id, friend_id)`` are distinct and join different users.  Exact scores sum to 1; users
    without links pass theirs to everyone alike.

    The score is a sum of steps: what reaches a user after 0, 1, 2 ... links.  Each step follows from the one before
    by the same positive rule, so once all users' steps shrink by nearly the same factor, that factor bounds all steps
    to come, and these are added at once.  Where scores swing between two groups of users, single steps never
    shrink evenly, but each step together with the damped one before it does (``both``).
    """
    links = materialize(links.select("user_id", "friend_id"))
    degrees = links.groupBy("user_id").agg(F.count("*").alias("degree"))
    n = users.count()
    start = F.lit((1 - damping) / max(n, 1))
    state = materialize(users.join(degrees, "user_id", "left").select(
        "user_id", "degree", start.alias("score"), start.alias("step"), F.lit(0.0).alias("both"), F.lit(0.0).alias("before")))
    unlinked = F.coalesce(F.sum(F.when(F.col("degree").isNull(), F.col("step"))), F.lit(0.0))
    ratio = F.when(F.col("before") > 0, F.col("both") / F.col("before")).when(F.col("both") > 0, F.lit(1.0))
    done = 0
    while n:
        idle, low, high, weight = state.agg(unlinked, F.min(ratio), F.max(ratio), F.max(F.col("both") / F.col("score"))).first()
        if done > 2 and high < 1:
            least, most = low / (1 - low), high / (1 - high)
            if (most - least) / 2 * weight <= tolerance * (1 + damping):
                rest = ((least + most) / 2 * F.col("both") - damping * F.col("step")) / (1 + damping)
                return state.select("user_id", (F.col("score") + rest).alias("score"))
        if damping ** (done + 1) <= tolerance * (1 - damping) / n:  # all that is still to come, against the smallest score
            break
        passed = state.where("degree is not null").select("user_id", (F.col("step") / F.col("degree")).alias("part"))
        reached = (links.join(F.broadcast(passed) if n <= BROADCAST_ROWS else passed, "user_id").groupBy(F.col("friend_id").alias("user_id"))
                   .agg(F.sum("part").alias("part")))
        step = damping * (F.coalesce("part", F.lit(0.0)) + idle / n)
        state = materialize(state.join(reached, "user_id", "left").select(
            "user_id", "degree", (F.col("score") + step).alias("score"), step.alias("step"),
            (step + damping * F.col("step")).alias("both"), F.col("both").alias("before")))
        done += 1
    return state.select("user_id", "score")
