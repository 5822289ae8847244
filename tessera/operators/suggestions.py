"""Friends of friends: for every user, the strangers who share the most friends with them.

Counting every two-step path would pair all users who list the same hub.  Here only
ordinary friends are paired up.  Who lists which hubs is kept in a short array
for each user, so that two arrays give the number of shared hubs, and each set of hubs has one
ranked list of users, of which a user reads no more than could reach the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.operators.lineage import materialize
from tessera.operators.ranking import first_n_per_group

# A friend listed by more users than this is a hub.
HUB_LISTERS = 1000
# Length of the ranked lists.  Users with nearly as many friends meet everyone who shares a hub with them instead.
LIST_LENGTH = 500
# Rows that one task counts: the number of tasks grows with the rows, and the memory of each stays the same.
TASK_ROWS = 500_000


def _hub_lists(hub_sets: DataFrame, length: int) -> DataFrame:
    """``(hubs, place, other, shared)``: for each set of hubs, the first users by shared hubs, then by id.

    Users with equal sets share equally many, so the first ``length`` of each set are enough.
    """
    members = first_n_per_group(hub_sets, ["hubs"], [F.col("user_id").asc()], length)
    by_hub = hub_sets.select("hubs").distinct().select("hubs", F.explode("hubs").alias("hub"))
    overlaps = (by_hub.join(by_hub.withColumnRenamed("hubs", "other_hubs"), "hub")
                .groupBy("hubs", "other_hubs").agg(F.count("*").alias("shared")))
    ranked = overlaps.join(members.select(F.col("hubs").alias("other_hubs"), F.col("user_id").alias("other")), "other_hubs")
    first = first_n_per_group(ranked, ["hubs"], [F.col("shared").desc(), F.col("other").asc()], length)
    row = F.struct((-F.col("shared")).alias("order"), "other")
    return (first.groupBy("hubs").agg(F.array_sort(F.collect_list(row)).alias("list"))
            .select("hubs", F.posexplode("list").alias("place", "row")).select("hubs", "place", "row.other", (-F.col("row.order")).alias("shared")))


def _total(df: DataFrame, value: Column) -> int:
    return df.agg(F.sum(value)).first()[0] or 0


def friend_suggestions(edges: DataFrame, k: int = 10, hub_listers: int = HUB_LISTERS,
                       list_length: int = LIST_LENGTH, task_rows: int = TASK_ROWS) -> DataFrame:
    """``(user_id, suggested_id, mutual_count)``: the first ``k`` strangers of each user by shared friends, then by id.

    ``edges`` are distinct pairs ``(user_id, friend_id)`` as ``friend_edges`` gives.  People are
    strangers if neither lists the other.

    Of its hubs' ranked list, a user with f friends reads the first k + f + 1.  At
    least k of these are strangers, and whoever comes later and shares nothing but hubs ranks behind them.

    Everyone a user meets is sent to one task, which counts and ranks them, so only ``k`` rows of a user travel on.
    A user who may meet more than ``task_rows`` is split among several tasks.
    """
    edges = materialize(edges)
    listers = materialize(edges.groupBy("friend_id").agg(F.count("*").alias("listers")))
    is_hub = F.col("listers") > hub_listers
    hubs = listers.where(is_hub)
    hub_edges = edges.join(broadcast_if_small(hubs), "friend_id", "left_semi")
    hub_sets = materialize(hub_edges.groupBy("user_id").agg(F.array_sort(F.collect_set("friend_id")).alias("hubs")))

    either = edges.union(edges.select("friend_id", "user_id"))
    reach = either.distinct().groupBy("user_id").agg((F.count("*") + k + 1).alias("reach"))
    readers = materialize(hub_sets.join(reach, "user_id"))
    from_lists = (readers.where(F.col("reach") <= list_length)
                  .join(broadcast_if_small(_hub_lists(hub_sets, list_length)), "hubs")
                  .where(F.col("place") < F.col("reach")).select("user_id", "other", "shared"))
    # Few users have so many friends: the sum of all friends bounds their number.
    busy = readers.where(F.col("reach") > list_length).select("user_id", F.explode("hubs").alias("friend_id"))
    other = F.col("user_id").alias("other")
    from_hubs = (hub_edges.select("friend_id", other).join(broadcast_if_small(busy), "friend_id")
                 .groupBy("user_id", "other").agg(F.count("*").alias("shared")))

    # Rows to count: two for each edge, the listers of an ordinary friend with each other, and what comes from hubs.
    pairs = F.when(is_hub, 0).otherwise(F.col("listers") * F.col("listers"))
    busy_rows = busy.join(listers, "friend_id").select("user_id", F.col("listers").alias("rows"))
    rows = (_total(listers, pairs + 2 * F.col("listers")) + _total(busy_rows, F.col("rows"))
            + _total(readers, F.least("reach", F.lit(list_length))))
    tasks = rows // task_rows + 1
    most = edges.select("user_id", F.lit(hub_listers).cast("bigint").alias("rows")).union(busy_rows)
    split = materialize(most.groupBy("user_id").agg(F.ceil(F.sum("rows") / task_rows).alias("parts")).where("parts > 1"))

    ordinary = (edges.join(broadcast_if_small(hubs), "friend_id", "left_anti").join(hub_sets, "user_id", "left")
                .repartition(tasks, "friend_id"))
    both = F.array_intersect("hubs", "other_hubs")
    shared = F.when(both.isNotNull(), F.size(both)).otherwise(0).cast("bigint").alias("shared")
    from_friends = (ordinary.join(ordinary.select("friend_id", other, F.col("hubs").alias("other_hubs")), "friend_id")
                    .select("user_id", "other", shared, F.lit(1).alias("paths"), F.lit(False).alias("friends")))
    met = (from_friends.union(from_lists.union(from_hubs).select("*", F.lit(0), F.lit(False)))
           .union(either.select("*", F.lit(0), F.lit(0), F.lit(True))).where(F.col("user_id") != F.col("other")))

    part = F.pmod(F.xxhash64("other"), F.coalesce("parts", F.lit(1))).alias("part")
    counted = (met.join(broadcast_if_small(split), "user_id", "left").select(*met.columns, part)
               .repartition(tasks, "user_id", "part").groupBy("user_id", "part", "other")
               .agg((F.sum("paths") + F.max("shared")).alias("mutual_count"), F.bool_or("friends").alias("friends")))
    strangers = counted.where(~F.col("friends")).select("user_id", F.col("other").alias("suggested_id"), "mutual_count")
    return first_n_per_group(strangers, ["user_id"], [F.col("mutual_count").desc(), F.col("suggested_id").asc()], k)
