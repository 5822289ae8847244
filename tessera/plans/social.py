"""Friend-graph jobs: friend sets, pairs, mutual-friend counts and top pairs.

Input ``friend_lists (user_id, friends ARRAY<BIGINT>)`` may repeat lines and
ids, hold the owner's own id, and name users without a line.  Every job works
on clean friend sets (see :mod:`tessera.operators.graph`); a friendship is an
unordered pair ``user_a < user_b`` counted once, scored only when both users
have a non-empty set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import tables
from tessera.operators import graph, suggestions
from tessera.operators.influence import influence
from tessera.operators.ranking import top_k
from tessera.sources.writers import saved, write_lines, write_table

PROFILE_FIELDS = ("first_name", "last_name", "address")


def _pair_order():
    return [F.col("mutual_count").desc(), F.col("user_a").asc(), F.col("user_b").asc()]


def mutual_friend_counts(friend_lists: DataFrame) -> DataFrame:
    """``(user_a, user_b, mutual_count)`` for every scored friendship."""
    return graph.mutual_friend_counts(graph.friend_edges(friend_lists))


def mutual_friend_counts_multiset(friend_lists: DataFrame) -> DataFrame:
    """Mutual counts for lists merged from several sources, where repeated ids count by their smaller number of copies."""
    return graph.mutual_friend_counts_multiset(graph.friend_copies(friend_lists))


def mutual_friend_lists(friend_lists: DataFrame) -> DataFrame:
    """``(user_a, user_b, mutual_friends)``: who the two users of each scored friendship share."""
    return graph.mutual_friend_lists(graph.friend_edges(friend_lists))


def top_friend_pairs(friend_lists: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` friendships with most shared friends, ties broken by ids."""
    ranked = top_k(mutual_friend_counts(friend_lists), _pair_order(), k)
    return ranked.select("rank", "user_a", "user_b", "mutual_count")


def _profile_side(profiles: DataFrame, prefix: str, key: str) -> DataFrame:
    return profiles.select(
        F.col("user_id").alias(key), *[F.col(c).alias(f"{prefix}_{c}") for c in PROFILE_FIELDS])


def attach_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner-join the profile of each endpoint; pairs missing either profile drop out."""
    return (pairs.join(_profile_side(profiles, "a", "user_a"), "user_a")
            .join(_profile_side(profiles, "b", "user_b"), "user_b"))


PROFILE_COLUMNS = [f"{p}_{c}" for p in ("a", "b") for c in PROFILE_FIELDS]


def top_friend_pairs_profiles(friend_lists: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Rank first, then attach profiles: pairs without both profiles drop out, ranks keep gaps."""
    top = top_friend_pairs(friend_lists, k)
    return (attach_profiles(top, profiles)
            .select("rank", "user_a", "user_b", "mutual_count", *PROFILE_COLUMNS))


def top_friend_pairs_profiles_known(friend_lists: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Keep pairs where both users have a profile, then rank and attach the profiles.

    The two semi joins filter before ranking; only the ``k`` winners are
    joined to the profile columns.
    """
    ids = profiles.select("user_id").distinct()
    known = (mutual_friend_counts(friend_lists)
             .join(ids.withColumnRenamed("user_id", "user_a"), "user_a", "left_semi")
             .join(ids.withColumnRenamed("user_id", "user_b"), "user_b", "left_semi"))
    top = top_k(known, _pair_order(), k)
    return (attach_profiles(top, profiles)
            .select("rank", "user_a", "user_b", "mutual_count", *PROFILE_COLUMNS))


def friend_pair_profiles(friend_lists: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every scored friendship with both users' names and addresses."""
    return (attach_profiles(mutual_friend_counts(friend_lists), profiles)
            .select("user_a", "user_b", "mutual_count", *PROFILE_COLUMNS))


def friend_sets(friend_lists: DataFrame) -> DataFrame:
    return graph.friend_sets(friend_lists)


def friendship_pairs(friend_lists: DataFrame) -> DataFrame:
    return graph.friendship_pairs(graph.friend_edges(friend_lists))


def friend_suggestions(friend_lists: DataFrame, k: int = 10, **limits: int) -> DataFrame:
    """For every user, up to ``k`` people with a list who share friends with them and aren't friends yet.

    ``limits`` are those of :func:`tessera.operators.suggestions.friend_suggestions`.
    """
    found = suggestions.friend_suggestions(graph.friend_edges(friend_lists), k, **limits)
    order = Window.partitionBy("user_id").orderBy(F.col("mutual_count").desc(), "suggested_id")
    return found.select("user_id", F.row_number().over(order).alias("rank"), "suggested_id",
                        F.col("mutual_count").cast("bigint").alias("mutual_count"))


def user_influence(friend_lists: DataFrame, damping: float = 0.85) -> DataFrame:
    """Every user who owns a line or stands in one, with a ``score`` that grows with the scores of those who list them."""
    users = friend_lists.select("user_id").union(friend_lists.select(F.explode("friends"))).where("user_id is not null").distinct()
    return influence(users, graph.friend_edges(friend_lists.where("user_id is not null")), damping)


def friend_list_report(friend_lists: DataFrame) -> DataFrame:
    """One-row validation summary of the raw adjacency lines."""
    per_line = friend_lists.agg(
        F.count("*").alias("lines"),
        F.countDistinct("user_id").alias("users"),
        F.count_if(F.col("friends").isNull()).alias("null_lists"),
        F.count_if(F.size("friends") == 0).alias("empty_lists"),
        F.coalesce(F.sum(F.size(F.filter("friends", lambda x: x == F.col("user_id")))), F.lit(0))
        .alias("self_entries"),
        F.coalesce(F.sum(F.size("friends") - F.size(F.array_distinct("friends"))), F.lit(0))
        .alias("repeated_entries"),
    )
    distinct_lines = friend_lists.select("user_id", "friends").distinct().agg(F.count("*").alias("distinct_lines"))
    owners = friend_lists.select(F.col("user_id").alias("id")).distinct()
    listed = (friend_lists.select(F.explode("friends").alias("id"))
              .where(F.col("id").isNotNull()).distinct())
    dangling = listed.join(owners, "id", "left_anti").agg(F.count("*").alias("dangling_ids"))
    return per_line.crossJoin(distinct_lines).crossJoin(dangling).select(
        *[F.col(c).cast("bigint").alias(c) for c in ("lines", "users", "null_lists", "empty_lists")],
        (F.col("lines") - F.col("distinct_lines")).cast("bigint").alias("repeated_lines"),
        *[F.col(c).cast("bigint").alias(c) for c in ("self_entries", "repeated_entries", "dangling_ids")],
    )


# Line formats of the result files.
def pair_count_line():
    return F.concat_ws("\t", F.concat_ws(",", "user_a", "user_b"), F.col("mutual_count").cast("string"))


def write_mutual_friend_counts(counts: DataFrame, path: str) -> None:
    """Lines ``user_a,user_b<TAB>mutual_count`` into an output folder."""
    write_lines(counts, pair_count_line(), path)


def write_top_friend_pairs(top: DataFrame, path: str) -> None:
    """Lines ``user_a,user_b<TAB>mutual_count`` in rank order, as one file."""
    write_lines(top, pair_count_line(), path, single_file=True, order_by=["rank"])


def write_top_friend_pairs_profiles(top: DataFrame, path: str) -> None:
    """Tab-separated lines, one per pair, in rank order, as one file."""
    cols = ["user_a", "user_b", "mutual_count", *PROFILE_COLUMNS]
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    write_lines(top, line, path, single_file=True, order_by=["rank"])


def write_friend_sets(sets: DataFrame, path: str) -> None:
    write_table(sets, path)


# Runners over a folder of tables.
def run_mutual_friend_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    result = mutual_friend_counts(tables.load(spark, folder, "friend_lists"))
    return saved(result, write_mutual_friend_counts, out)


def run_mutual_friend_counts_multiset(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    counts = mutual_friend_counts_multiset(tables.load(spark, folder, "merged_friend_lists"))
    return saved(counts, write_mutual_friend_counts, out)


def run_mutual_friend_lists(spark: SparkSession, folder: str) -> DataFrame:
    return mutual_friend_lists(tables.load(spark, folder, "friend_lists"))


def run_top_friend_pairs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    result = top_friend_pairs(tables.load(spark, folder, "friend_lists"))
    return saved(result, write_top_friend_pairs, out)


def run_top_friend_pairs_profiles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    result = top_friend_pairs_profiles(tables.load(spark, folder, "friend_lists"),
                                       tables.load(spark, folder, "user_profiles"))
    return saved(result, write_top_friend_pairs_profiles, out)


def run_top_friend_pairs_profiles_known(spark: SparkSession, folder: str) -> DataFrame:
    return top_friend_pairs_profiles_known(tables.load(spark, folder, "friend_lists"),
                                           tables.load(spark, folder, "user_profiles"))


def run_friend_pair_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return friend_pair_profiles(tables.load(spark, folder, "friend_lists"),
                                tables.load(spark, folder, "user_profiles"))


def run_friend_sets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    result = friend_sets(tables.load(spark, folder, "friend_lists"))
    return saved(result, write_friend_sets, out)


def run_friendship_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return friendship_pairs(tables.load(spark, folder, "friend_lists"))


def run_friend_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return friend_suggestions(tables.load(spark, folder, "friend_lists"))


def run_user_influence(spark: SparkSession, folder: str) -> DataFrame:
    return user_influence(tables.load(spark, folder, "friend_lists"))


def run_friend_list_report(spark: SparkSession, folder: str) -> DataFrame:
    return friend_list_report(tables.load(spark, folder, "friend_lists"))


# Reference SQL.  Mutual counts join edges instead of intersecting arrays, so
# the statement is independent of the Spark plan.
_EDGES = """edges AS (
  SELECT DISTINCT user_id AS u, f
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id
)"""

_MUTUAL = _EDGES + """, listed AS (SELECT DISTINCT u FROM edges),
pairs AS (
  SELECT DISTINCT least(u, f) AS user_a, greatest(u, f) AS user_b
  FROM edges WHERE f IN (SELECT u FROM listed)
), common AS (
  SELECT p.user_a, p.user_b, count(*) AS n
  FROM pairs p JOIN edges x ON x.u = p.user_a JOIN edges y ON y.u = p.user_b AND y.f = x.f
  GROUP BY p.user_a, p.user_b
), mutual AS (
  SELECT p.user_a, p.user_b, CAST(coalesce(c.n, 0) AS BIGINT) AS mutual_count
  FROM pairs p LEFT JOIN common c ON c.user_a = p.user_a AND c.user_b = p.user_b
)"""

MUTUAL_FRIEND_COUNTS_SQL = "WITH " + _MUTUAL + "\nSELECT user_a, user_b, mutual_count FROM mutual"

MUTUAL_FRIEND_LISTS_SQL = "WITH " + _MUTUAL + """, shared AS (
  SELECT p.user_a, p.user_b, list_sort(list(x.f)) AS mutual_friends
  FROM pairs p JOIN edges x ON x.u = p.user_a JOIN edges y ON y.u = p.user_b AND y.f = x.f
  GROUP BY p.user_a, p.user_b
)
SELECT p.user_a, p.user_b, coalesce(s.mutual_friends, []::BIGINT[]) AS mutual_friends
FROM pairs p LEFT JOIN shared s ON s.user_a = p.user_a AND s.user_b = p.user_b"""

TOP_FRIEND_PAIRS_SQL = "WITH " + _MUTUAL + """
SELECT CAST(row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b) AS INTEGER) AS rank,
       user_a, user_b, mutual_count
FROM mutual
ORDER BY mutual_count DESC, user_a, user_b
LIMIT 10"""

_PROFILE_SELECT = """pa.first_name AS a_first_name, pa.last_name AS a_last_name, pa.address AS a_address,
       pb.first_name AS b_first_name, pb.last_name AS b_last_name, pb.address AS b_address"""

TOP_FRIEND_PAIRS_PROFILES_SQL = "WITH " + _MUTUAL + """, top AS (
  SELECT CAST(row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b) AS INTEGER) AS rank,
         user_a, user_b, mutual_count
  FROM mutual ORDER BY mutual_count DESC, user_a, user_b LIMIT 10
)
SELECT t.rank, t.user_a, t.user_b, t.mutual_count, """ + _PROFILE_SELECT + """
FROM top t JOIN user_profiles pa ON pa.user_id = t.user_a JOIN user_profiles pb ON pb.user_id = t.user_b"""

TOP_FRIEND_PAIRS_PROFILES_KNOWN_SQL = "WITH " + _MUTUAL + """, known AS (
  SELECT m.*, """ + _PROFILE_SELECT + """
  FROM mutual m JOIN user_profiles pa ON pa.user_id = m.user_a JOIN user_profiles pb ON pb.user_id = m.user_b
)
SELECT CAST(row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b) AS INTEGER) AS rank,
       user_a, user_b, mutual_count, a_first_name, a_last_name, a_address, b_first_name, b_last_name, b_address
FROM known ORDER BY mutual_count DESC, user_a, user_b LIMIT 10"""

FRIEND_PAIR_PROFILES_SQL = "WITH " + _MUTUAL + """
SELECT m.user_a, m.user_b, m.mutual_count, """ + _PROFILE_SELECT + """
FROM mutual m JOIN user_profiles pa ON pa.user_id = m.user_a JOIN user_profiles pb ON pb.user_id = m.user_b"""

FRIEND_SETS_SQL = "WITH " + _EDGES + """
SELECT u AS user_id, list_sort(list(f)) AS friends, CAST(count(*) AS BIGINT) AS friend_count
FROM edges GROUP BY u"""

FRIENDSHIP_PAIRS_SQL = "WITH " + _EDGES + """
SELECT least(u, f) AS user_a, greatest(u, f) AS user_b, CAST(count(*) AS INTEGER) AS listed_by
FROM edges GROUP BY 1, 2"""

FRIEND_SUGGESTIONS_SQL = "WITH " + _EDGES + """, shared AS (
  SELECT x.u AS user_id, y.u AS suggested_id, count(*) AS mutual_count
  FROM edges x JOIN edges y ON x.f = y.f AND x.u <> y.u GROUP BY x.u, y.u
), ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, suggested_id) AS rank
  FROM shared s
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.u = s.user_id AND e.f = s.suggested_id)
    AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.u = s.suggested_id AND e.f = s.user_id)
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, suggested_id, CAST(mutual_count AS BIGINT) AS mutual_count
FROM ranked WHERE rank <= 10"""

FRIEND_LIST_REPORT_SQL = """
WITH lines AS (SELECT * FROM friend_lists),
listed AS (SELECT DISTINCT f FROM (SELECT unnest(friends) AS f FROM lines) WHERE f IS NOT NULL)
SELECT
  CAST((SELECT count(*) FROM lines) AS BIGINT) AS lines,
  CAST((SELECT count(DISTINCT user_id) FROM lines) AS BIGINT) AS users,
  CAST((SELECT count(*) FROM lines WHERE friends IS NULL) AS BIGINT) AS null_lists,
  CAST((SELECT count(*) FROM lines WHERE len(friends) = 0) AS BIGINT) AS empty_lists,
  CAST((SELECT count(*) FROM lines) - (SELECT count(*) FROM (SELECT DISTINCT user_id, friends FROM lines))
       AS BIGINT) AS repeated_lines,
  CAST((SELECT coalesce(sum(len(list_filter(friends, lambda x: x = user_id))), 0) FROM lines) AS BIGINT)
       AS self_entries,
  CAST((SELECT coalesce(sum(len(friends) - len(list_distinct(friends))), 0) FROM lines) AS BIGINT)
       AS repeated_entries,
  CAST((SELECT count(*) FROM listed WHERE f NOT IN (SELECT user_id FROM lines)) AS BIGINT) AS dangling_ids
"""
