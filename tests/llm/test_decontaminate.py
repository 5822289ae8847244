import random
import re

import numpy as np

from tessera.llm import decontaminate
from tessera.llm.decontaminate import find_passages
from tessera.llm.fm_index import FmIndex

WORD = re.compile("[0-9a-z\x80-\U0010ffff]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window):
    out = {}
    for key, text in docs:
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            for phrase in {tuple(p[i:i + window]) for i in range(max(1, len(p) - window + 1))} if p else ():
                for i in range(len(words) - len(phrase) + 1):
                    if tuple(words[i:i + len(phrase)]) == phrase:
                        hit.update(range(i, i + len(phrase)))
                        found.add(str(item))
        out[key] = (len(words), sorted(hit), sorted(found))
    return out


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    text = rng.integers(0, 4, 500)
    patterns = rng.integers(1, 6, (60, 3))
    index = FmIndex(text, step=5)
    for pattern, low, high in zip(patterns, *index.search(patterns)):
        want = [i for i in range(498) if (text[i:i + 3] == pattern).all()]
        assert sorted(index.locate(np.arange(low, high))) == want


def check(spark, docs, items, window=4):
    found = find_passages(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, spans string"),
                          spark.createDataFrame(items, "item_id long, text string"), window=window).collect()
    want = brute_force(docs, items, window)
    texts = dict(docs)
    assert len(found) == len(docs)
    for row in found:
        words = [w for s in row.spans for w in range(s.first_word, s.last_word + 1)]
        assert (row.n_words, words, row["items"]) == want[row.doc_id]
        assert [split(texts[row.doc_id][s.start:s.end]) for s in row.spans] == [
            split(texts[row.doc_id])[s.first_word:s.last_word + 1] for s in row.spans]


def random_texts():
    rng = random.Random(5)
    words = ["Aa", "b", "É", "d1", "ee"]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(2, 9)))) for i in range(12)] + [(99, "only this"), (98, "")]
    docs = [(i, ", ".join(rng.choices([*words, "zz"], k=rng.randint(0, 60)))) for i in range(80)]
    return docs, items


def test_equals_brute_force(spark):
    check(spark, *random_texts())


def test_a_benchmark_searched_in_blocks_gives_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PASS_CHARS", 300)
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 60)
    check(spark, *random_texts())


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "a b c d"), (4, "a b c d"), (5, "a b c d " * 30_000), (6, "...")]
    check(spark, docs[:4] + docs[5:], [(1, "A b-c d"), (1, "x"), (None, None), (2, "")])
    rows = find_passages(spark.createDataFrame(docs[4:5], "doc_id long, text string"), spark.createDataFrame([(1, "a b c d")], "item_id long, text string"))
    assert rows.first().spans[0].last_word == 119_999
    empty = spark.createDataFrame([], "doc_id long, text string")
    no_items = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(empty, no_items).count() == 0
    assert find_passages(spark.createDataFrame(docs, "doc_id long, text string"), no_items).where("size(spans) > 0").count() == 0
