import random
import re
from collections import Counter

from tessera.llm import spelling


def one_edit(a, b):
    """Whether two words differ by one inserted, deleted or replaced character."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected(texts, min_chars=6, min_count=5, ratio=5):
    """Every frequent word with its form, root and counts, from comparing all pairs."""
    lower = {c: c + 32 for c in range(65, 91)}
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: c for w, c in n.items() if len(w) >= min_chars and c >= min_count}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if n[b] >= ratio * n[w]}
    rows = set()
    for word in n:
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n[word], len(near[word]), n.get(form.get(word))))
    return rows


def made_up_texts():
    """Words with typing errors, made up for the test, some of them with thousands of copies."""
    draw = random.Random(11)
    words = ["colour", "modelling", "Straßenbahn", "aaaaaaa", "aaaaaaaa", "übermäßig", "shorts", "x" * 300, "x" * 299 + "y"]
    texts = [None, "", "  42 — !", "short"]
    for word in words:
        texts += [f"{word} {word.upper()},{word}-{word}"] * draw.choice([2, 40, 700])
        for _ in range(12):
            at = draw.randrange(len(word))
            wrong = word[:at] + draw.choice(["", "e", "é" + word[at]]) + word[at + 1:]
            texts += [wrong] * draw.choice([4, 5, 9, 60])
    return texts


def test_equals_comparing_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1, "clash") for t in texts], "text string, n int, word string").repartition(3)
    found = spelling.spelling_forms(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == expected(texts)


def test_crowded_chunks_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CROWD", 3)
    draw = random.Random(2)
    words = {"".join(draw.choices("ab", k=draw.randint(6, 9))) for _ in range(300)}
    found = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"))
    assert {frozenset(r) for r in found.collect()} == {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}


def test_counts_do_not_depend_on_batches(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 2)
    docs = spark.createDataFrame([("letters letters numbers",), ("Symbols letters",)], "text string")
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {("letters", 3), ("numbers", 1), ("symbols", 1)}


def test_empty_table(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "text string")).count() == 0
