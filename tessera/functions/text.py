"""Text expressions: tokens, sentences, lexicon scores and sentiment labels.

Everything is a built-in array or regex expression evaluated per row inside
whole-stage code generation; no Python runs per row, and a document needs no
shuffle or state to be scored, so the same expressions serve batch and
streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are maximal runs of characters other than space and line breaks.
TOKEN_SEPARATORS = "[ \\n\\r]+"

# A sentence starts at a character that is neither white space nor a
# terminator, runs to the next terminator (or the end) and takes the whole
# run of terminators that follows.
SENTENCE_PATTERN = "[^ \\t\\n\\r.!?][^.!?]*[.!?]*"

# Words scored by the lexicon: runs of a-z in the lower-cased sentence.
WORD_PATTERN = "[a-z]+"

# Fixed sentiment word lists.
POSITIVE_WORDS = ("good", "great", "love", "happy", "excellent", "nice", "wonderful")
NEGATIVE_WORDS = ("bad", "awful", "hate", "sad", "terrible", "poor", "boring")

# Sentence classes run from 0 (very negative) to 4 (very positive); 2 is neutral.
NEUTRAL_CLASS = 2
MAX_CLASS = 4

LABELS = ("NEGATIVE", "Neutral", "POSITIVE", "Not Applicable")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Non-empty tokens split at spaces and line breaks; null text gives none."""
    return F.filter(F.split(F.coalesce(_col(text), F.lit("")), TOKEN_SEPARATORS, -1), lambda t: t != "")


def tokens_keeping_empty(text: Column | str) -> Column:
    """Tokens by single spaces per line, where runs of spaces give empty tokens.

    Lines are cut at ``\\n``; trailing spaces are removed; a line that had
    characters and is now empty gives nothing, any other line (the empty line
    included) is split at every space.
    """
    def line_tokens(line: Column) -> Column:
        kept = F.rtrim(line)
        return F.when((line != "") & (kept == ""), F.array().cast("array<string>")).otherwise(
            F.split(kept, " ", -1))

    return F.flatten(F.transform(F.split(_col(text), "\n", -1), line_tokens))


def sentences(text: Column | str) -> Column:
    """The sentences of a text, in order; null text gives none."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(SENTENCE_PATTERN), 0)


def _count_in(words: Column, vocabulary: tuple[str, ...]) -> Column:
    return F.size(F.filter(words, lambda w: w.isin(*vocabulary)))


def lexicon_scorer(sentence: Column) -> Column:
    """``struct(positive, negative, sentence_class)`` of one sentence from the fixed lists."""
    words = F.regexp_extract_all(F.lower(sentence), F.lit(WORD_PATTERN), 0)
    pos = _count_in(words, POSITIVE_WORDS)
    neg = _count_in(words, NEGATIVE_WORDS)
    cls = F.least(F.greatest(F.lit(NEUTRAL_CLASS) + pos - neg, F.lit(0)), F.lit(MAX_CLASS))
    return F.struct(pos.alias("positive"), neg.alias("negative"), cls.alias("sentence_class"))


def scored_sentences(text: Column | str, scorer=lexicon_scorer) -> Column:
    """Array of ``struct(pos, sentence, length, positive, negative, sentence_class)``.

    ``length`` counts Unicode code points.  ``scorer`` maps a sentence column
    to a struct with at least ``sentence_class``.
    """
    def one(s: Column, i: Column) -> Column:
        sc = scorer(s)
        return F.struct(i.alias("pos"), s.alias("sentence"), F.length(s).alias("length"),
                        sc["positive"].alias("positive"), sc["negative"].alias("negative"),
                        sc["sentence_class"].alias("sentence_class"))

    return F.transform(sentences(text), one)


def weighted_sums(scored: Column) -> Column:
    """``struct(sentences, class_length, length)``: count, Σ class·length and Σ length."""
    zero = F.struct(F.lit(0).cast("bigint").alias("sentences"), F.lit(0).cast("bigint").alias("class_length"),
                    F.lit(0).cast("bigint").alias("length"))
    return F.aggregate(scored, zero, lambda acc, s: F.struct(
        (acc["sentences"] + 1).alias("sentences"),
        (acc["class_length"] + s["sentence_class"] * s["length"]).alias("class_length"),
        (acc["length"] + s["length"]).alias("length")))


def weighted_score(class_length: Column, length: Column) -> Column:
    """Σ class·length / Σ length; null without sentences."""
    return F.when(length > 0, class_length.cast("double") / length.cast("double"))


def sentiment_label(score: Column, policy: str = "corrected") -> Column:
    """Label a 0..4 score.

    ``corrected``: null, <= 0 or >= 5 is Not Applicable; < 1.6 NEGATIVE;
    <= 2 Neutral; otherwise POSITIVE.  ``literal`` tests the rules in their
    written order (null, <= 2, < 5), where every score up to 2 is Neutral, so
    NEGATIVE never occurs.
    """
    if policy == "corrected":
        return (F.when(score.isNull() | (score <= 0) | (score >= 5), "Not Applicable")
                .when(score < 1.6, "NEGATIVE").when(score <= 2, "Neutral").otherwise("POSITIVE"))
    if policy == "literal":
        return (F.when(score.isNull(), "Not Applicable").when(score <= 2, "Neutral")
                .when(score < 5, "POSITIVE").otherwise("Not Applicable"))
    raise ValueError(f"unknown label policy {policy!r}")
