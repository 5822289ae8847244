"""Spelling variants: frequent words that differ in one character, grouped under the usual form.

Two words that differ by one inserted, deleted or replaced character agree in one
half.  So the longer word gives two disjoint chunks, its halves, and the other one
its positional grams of the same length, where a chunk can meet them: in the same
place, or one place off if a character is missing before.  Words that share a
chunk are compared.

Many words share common beginnings and endings.  Where a chunk brings too many
together, the edit must lie in the rest of the word, which is halved again, so that
they join on the chunk and one more of half the size, until the groups are small or only the
edited character is left out.  No pair is lost, and no large group is compared.

Words are maximal runs of Latin letters with A-Z in lower case.  A null text has
none.  Rows need no key, and repeated rows count as often as they occur.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.shingles import LOWER
from tessera.llm.workers import prepare_workers
from tessera.operators.joins import broadcast_if_small
from tessera.operators.lineage import materialize

MIN_CHARS, MIN_COUNT, RATIO = 6, 5, 5
# Words that may meet on one chunk before it is made longer.
CROWD = 50
# Distinct words that a task counts before it hands them on.
COUNTED = 300_000

CHUNK = ["size", "begin", "end", "rest"]


def word_counts(docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for words of at least ``min_chars`` characters."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = re.compile(f"[a-zÀ-ÿ]{{{min_chars},}}").findall
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(words((value.as_py() or "").encode().translate(LOWER).decode()))
                if len(counts) > COUNTED:
                    yield as_batch(counts)
                    counts.clear()
        yield as_batch(counts)

    def as_batch(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    prepare_workers(docs.sparkSession)
    return docs.select(text).mapInArrow(tally, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def chunks(words: DataFrame, begin: Column, end: Column) -> DataFrame:
    """``words`` with what remains of them without the characters from ``begin`` to ``end``, where the edit is.

    ``missing`` words take part as the shorter of two: they lack one of these characters.
    """
    rest = F.concat(F.substring("word", F.lit(1), begin), F.substring("word", end - F.col("missing") + 1, F.length("word")))
    return words.select("word", "missing", "size", begin.alias("begin"), end.alias("end"), rest.alias("rest"))


def halves(rows: DataFrame) -> DataFrame:
    """Each row twice, with the edit in the first and in the second half of the part that is left out."""
    middle = F.floor((F.col("begin") + F.col("end")) / 2).cast("int")
    parts = F.array(F.struct(F.col("begin").alias("from"), middle.alias("to")), F.struct(middle.alias("from"), F.col("end").alias("to")))
    return chunks(rows.withColumn("part", F.explode(parts)), F.col("part.from"), F.col("part.to"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct words that differ by one edit, in one direction each."""
    missing = F.explode(F.array(F.lit(0), F.lit(1))).alias("missing")
    rows = words.select("word", missing).select("word", "missing", (F.length("word") + F.col("missing")).alias("size"))
    rows = materialize(halves(rows.withColumn("begin", F.lit(0)).withColumn("end", F.col("size"))))
    found = None
    while True:
        crowded = materialize(rows.groupBy(CHUNK).agg(F.count("*").alias("n")).where((F.col("n") > CROWD) & (F.col("end") - F.col("begin") > 1)).drop("n"))
        over = crowded.isEmpty()
        some = rows if over else rows.join(broadcast_if_small(crowded), CHUNK, "left_anti")
        whole = some.where("missing = 0").select(*CHUNK, F.col("word").alias("a"))
        other = some.select(*CHUNK, F.col("word").alias("b"), "missing")
        pairs = (whole.join(other, CHUNK).where(((F.col("missing") == 1) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
                 .select("a", "b"))
        found = pairs if found is None else found.union(pairs)
        if over:
            return found.distinct()
        rows = materialize(halves(rows.join(broadcast_if_small(crowded), CHUNK, "left_semi")))


def spelling_forms(docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Every frequent ``word`` with its usual ``form`` and the ``root`` of its group.

    A word's form is the most frequent word near it (of several, the first in code-point order), if that occurs at
    least ``ratio`` times as often; else it has none.  The root is the last word that forms lead to.  ``n`` and ``form_n``
    count occurrences, and ``n_near`` the words nearby.
    """
    words = materialize(word_counts(docs, text, min_chars).where(F.col("n") >= min_count))
    pairs = near_words(words)
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    best = F.min(F.struct((-F.col("near_n")).alias("fewer"), "near"))
    near = (both.join(words.toDF("near", "near_n"), "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")))
    usual = -F.col("best.fewer") >= ratio * F.col("n")
    forms = materialize(words.join(near, "word", "left")
                        .select("word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(usual, -F.col("best.fewer")).alias("form_n")))
    return (forms.join(roots(forms, ratio), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def roots(forms: DataFrame, ratio: int) -> DataFrame:
    """The last word that the forms of each ``word`` lead to.

    A form occurs ``ratio`` times as often, so a chain is short; each step doubles how far a word looks.
    """
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    rarest, most = forms.agg(F.min("n"), F.max("n")).first()
    steps = math.ceil(math.log2(1 + math.log(most / rarest, ratio))) if most else 0
    for _ in range(steps):
        links = links.join(links.toDF("root", "next"), "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return links
