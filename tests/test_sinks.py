"""Writers and readers: every result format survives a round trip."""

from tessera.plans import items, leads, posts, social
from tessera.sources import read_item_matrix, read_ratings, read_keyed_table, upsert_table

POST_SCHEMA = "post_id bigint, user_id bigint, posted_at timestamp, received_at timestamp, text string"


def part_lines(spark, path):
    return sorted(r.value for r in spark.read.text(str(path)).collect())


def test_mutual_counts_lines(spark, tmp_path):
    df = spark.createDataFrame([(1, [2, 3]), (2, [1, 3]), (3, [1])], "user_id bigint, friends array<bigint>")
    social.write_mutual_friend_counts(social.mutual_friend_counts(df), str(tmp_path / "out"))
    assert part_lines(spark, tmp_path / "out") == ["1,2\t1", "1,3\t0", "2,3\t1"]


def test_profile_pairs_as_one_tab_separated_file(spark, tmp_path):
    df = spark.createDataFrame([(1, [2, 3]), (2, [1, 3]), (3, [1, 2])], "user_id bigint, friends array<bigint>")
    profiles = spark.createDataFrame([(u, f" F{u}", None, f"{u} Elm St, Apt 1") for u in (1, 2, 3)],
                                     "user_id bigint, first_name string, last_name string, address string")
    social.write_top_friend_pairs_profiles(social.top_friend_pairs_profiles(df, profiles, k=2), str(tmp_path / "p"))
    files = [p for p in (tmp_path / "p").iterdir() if p.name.startswith("part-")]
    lines = files[0].read_text().splitlines()
    assert len(files) == 1 and lines[0] == "1\t2\t1\t F1\t\t1 Elm St, Apt 1\t F2\t\t2 Elm St, Apt 1"


def test_friend_sets_table(spark, tmp_path):
    df = spark.createDataFrame([(1, [3, 2, 2, 1])], "user_id bigint, friends array<bigint>")
    social.write_friend_sets(social.friend_sets(df), str(tmp_path / "t"))
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "t")).collect()] == [(1, [2, 3], 2)]


def test_lead_lines(spark, tmp_path):
    act = spark.createDataFrame([(1, " web", 1.0, None), (2, " web", 3.0, None)],
                                "contact_id bigint, event string, score double, logged_at timestamp")
    w = spark.createDataFrame([("web", 1.0)], "event string, weight double")
    leads.write_lead_scores(leads.lead_scores(act, w), str(tmp_path / "l"))
    assert part_lines(spark, tmp_path / "l") == ["1, bronze, 0", "2, platinum, 100"]


def test_word_lines_and_sentiment_table(spark, tmp_path):
    df = spark.createDataFrame([(1, 1, None, None, "good good. x")], POST_SCHEMA)
    posts.write_word_count(posts.word_count(df), str(tmp_path / "w"))
    assert part_lines(spark, tmp_path / "w") == ["good\t1", "good.\t1", "x\t1"]
    posts.write_document_sentiment(posts.document_sentiment(df), str(tmp_path / "s"))
    assert spark.read.parquet(str(tmp_path / "s")).first().label == "POSITIVE"


def test_vector_quarantine_and_report(spark, tmp_path):
    df = spark.createDataFrame([(1, [1.0] * 24), (2, [1.0] * 3)], "item_id bigint, features array<double>")
    items.write_vector_checks(items.vector_checks(df), str(tmp_path / "v"), str(tmp_path / "q"))
    assert spark.read.parquet(str(tmp_path / "v")).count() == 1
    assert spark.read.parquet(str(tmp_path / "q")).first().n_values == 3
    assert tuple(items.vector_report(df).first()) == (1, 1)


def test_rating_and_matrix_lines(spark, tmp_path):
    r = tmp_path / "ratings.dat"
    r.write_text("1::10::4.0::978300760\n2::11::3.5::978302109::extra\n")
    assert sorted(tuple(x) for x in read_ratings(spark, str(r)).collect()) == [(1, 10, 4.0), (2, 11, 3.5)]
    assert read_ratings(spark, str(r), with_time=True).first().rated_at is not None
    m = tmp_path / "matrix.txt"
    m.write_text("7 0 1.5 2\n8 3 0 0\n")
    assert sorted((x.item_id, x.features) for x in read_item_matrix(spark, str(m)).collect()) == [
        (7, [0.0, 1.5, 2.0]), (8, [3.0, 0.0, 0.0])]


def test_keyed_upsert_inserts_and_replaces(spark, tmp_path):
    path = str(tmp_path / "k")
    upsert_table(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), path, ["k"])
    upsert_table(spark.createDataFrame([("b", 5), ("c", 3)], "k string, v int"), path, ["k"])
    assert sorted(tuple(r) for r in read_keyed_table(spark, path).collect()) == [("a", 1), ("b", 5), ("c", 3)]


def test_an_upsert_stopped_half_way_loses_no_key(spark, tmp_path):
    path = str(tmp_path / "k")
    schema = "k string, v int"
    upsert_table(spark.createDataFrame([("a", 1), (None, 2)], schema), path, ["k"], version=0)
    # What a write that was stopped leaves behind: a version's folder without its rows.
    (tmp_path / "k" / "_version=1" / "_temporary").mkdir(parents=True)
    assert sorted(map(tuple, read_keyed_table(spark, path).collect()), key=str) == [("a", 1), (None, 2)]
    for _ in range(2):
        upsert_table(spark.createDataFrame([("a", 5), ("c", 3)], schema), path, ["k"], version=1)
    assert sorted(map(tuple, read_keyed_table(spark, path).collect()), key=str) == [("a", 5), ("c", 3), (None, 2)]


def test_an_empty_first_upsert_can_be_read_and_followed(spark, tmp_path):
    path = str(tmp_path / "k")
    upsert_table(spark.createDataFrame([], "k string, v int"), path, ["k"])
    assert read_keyed_table(spark, path).count() == 0
    upsert_table(spark.createDataFrame([("a", 1)], "k string, v int"), path, ["k"])
    assert [tuple(r) for r in read_keyed_table(spark, path).collect()] == [("a", 1)]
