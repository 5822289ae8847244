import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import dedup
from tessera.llm.components import connected_components, contracted
from tessera.llm.dedup import near_duplicates
from tessera.llm.shingles import shingle_sets


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def brute_force(docs):
    """Components by comparing all pairs of shingle sets."""
    sets = {k: shingles(t) for k, t in docs}
    component = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if (same := len(sets[a] & sets[b])) and 100 * same >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if component[a] < component[b]:
                component[b], changed = component[a], True
    return {k: (len(sets[k]), component[k], component[k] == k) for k in sets}


def copies():
    """Made-up texts with exact copies, and copies in which one or several words differ."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(30, 120))
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate([*texts, None, "", " \t\n", None, "One two", "one  TWO", "one", "É x", "é x"]))


def test_equals_brute_force(spark):
    docs = copies()
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").withColumn("component_id", F.lit("clash")), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(docs)
    assert len(found) == len(docs)


def test_large_group_without_its_original(spark):
    """Made-up copies of a text that is not there itself, each with other words replaced."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    docs = []
    for i in range(400):
        copy = list(base)
        for place in rng.sample(range(200), 4):
            copy[place] = f"x{rng.randrange(10 ** 6)}"
        docs.append((i, " ".join(copy)))
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(docs)


def test_length_of_shingles(spark):
    words = [f"w{i}" for i in range(90)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words[:30], "x", *words[31:60], "y", *words[61:]]))], "doc_id long, text string")
    assert near_duplicates(docs).where("kept").count() == 2
    assert near_duplicates(docs, words=4).where("kept").count() == 1


def test_odd_rows(spark):
    long = " ".join(map(str, range(60_000)))
    rows = [(7, "a b c d e"), (7, "a b c d e"), (None, "a b c d e"), (9, "a b c d e"), (None, None), (3, long), (4, long + " x")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, False), (0, 7, False), (3, 3, True), (4, 3, False), (7, 7, True), (7, 7, True), (9, 7, False)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_round_of_components_needs_no_join(spark):
    links = spark.createDataFrame([(2, 1), (3, 2), (4, 3)], "high long, low long")
    found = contracted(links)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {(2, 1), (3, 1), (4, 2)}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 540)] + [(2, 500)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (159, 160)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 2 for i in range(500, 540)}


def test_shingle_sets_do_not_depend_on_the_batch():
    texts = ["a b c d e", None, "x", "A b c d e", "é " * 50_000]
    together = list(shingle_sets(texts))
    assert all(np.array_equal(a, next(shingle_sets([t]))) for a, t in zip(together, texts))
    assert np.array_equal(together[0], together[3]) and not len(together[1])


def test_texts_with_a_common_template_hardly_meet(spark):
    """Made-up texts that share a third of their words, but are not similar enough to be linked."""
    rng = random.Random(3)
    template = [f"t{i}" for i in range(50)]
    texts = [" ".join([*(f"w{rng.randrange(5000)}" for _ in range(75)), *template, *(f"w{rng.randrange(5000)}" for _ in range(25))]) for _ in range(600)]
    docs = spark.createDataFrame([*enumerate(texts), (600, texts[0] + " end")], "node long, text string")
    members = docs.select("node", F.col("node").alias("component"))
    assert [tuple(r) for r in dedup.remaining_candidates(members, docs, 80, 5).collect()] == [(0, 600)]
