"""Text jobs over ``posts``: word counts, sentences and sentiment.

Repeated deliveries of a post are identical, so every job first keeps one row
per ``post_id``.  Sentences, classes and document scores are array
expressions on that row; only the word counts and per-author rollups shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import tables
from tessera.functions import text as T
from tessera.operators.ranking import top_k
from tessera.sources.writers import saved, write_lines, write_table


def distinct_posts(posts: DataFrame) -> DataFrame:
    return posts.dropDuplicates(["post_id"])


def word_count(posts: DataFrame) -> DataFrame:
    """Case-sensitive token counts; punctuation and Unicode kept as written."""
    return (distinct_posts(posts).select(F.explode(T.tokens("text")).alias("word"))
            .groupBy("word").agg(F.count("*").alias("count")))


def word_count_with_empty(posts: DataFrame) -> DataFrame:
    """Token counts under single-space splitting per line, where empty tokens count too."""
    return (distinct_posts(posts).where(F.col("text").isNotNull())
            .select(F.explode(T.tokens_keeping_empty("text")).alias("word"))
            .groupBy("word").agg(F.count("*").alias("count")))


def text_word_count(lines: DataFrame) -> DataFrame:
    """Case-sensitive token counts of a text file's lines (column ``line``).

    Trailing spaces go; what is left is cut at every single space, so doubled
    and leading spaces give empty tokens, and so does an empty line.  A line of
    spaces alone gives none.  A line break inside a value starts a new line.
    """
    line = F.explode(F.split(F.regexp_replace("line", r"\r$", ""), r"\r\n|\r|\n", -1)).alias("line")
    rest = F.rtrim(F.col("line"))
    tokens = F.when((F.col("line") == "") | (rest != ""), F.split(rest, " ", -1)).otherwise(F.array().cast("array<string>"))
    return lines.select(line).select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count("*").alias("count"))


def top_words(posts: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(word_count(posts), [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select("rank", "word", "count")


def _scored(posts: DataFrame, scorer=T.lexicon_scorer) -> DataFrame:
    return distinct_posts(posts).select("post_id", "user_id", T.scored_sentences("text", scorer).alias("s"))


def _scored_rows(posts: DataFrame, scorer=T.lexicon_scorer) -> DataFrame:
    """Sentences scored on every delivered row; callers reduce each post to a few
    numbers and then keep one row per post, so the text itself never shuffles."""
    return posts.select("post_id", "user_id", T.scored_sentences("text", scorer).alias("s"))


def post_sentences(posts: DataFrame) -> DataFrame:
    return (distinct_posts(posts).select("post_id", F.posexplode(T.sentences("text")).alias("pos", "sentence"))
            .select("post_id", F.col("pos").cast("int"), "sentence", F.length("sentence").alias("length")))


def sentence_classes(posts: DataFrame, scorer=T.lexicon_scorer) -> DataFrame:
    return (_scored(posts, scorer).select("post_id", F.explode("s").alias("x"))
            .select("post_id", F.col("x.pos").cast("int").alias("pos"), "x.length",
                    F.col("x.positive").cast("int").alias("positive"),
                    F.col("x.negative").cast("int").alias("negative"),
                    F.col("x.sentence_class").cast("int").alias("sentence_class")))


def longest_sentence_class(posts: DataFrame, scorer=T.lexicon_scorer) -> DataFrame:
    """Class of each post's longest sentence (lowest position on ties)."""
    key = F.transform("s", lambda x: F.struct(x["length"].alias("length"), (-x["pos"]).alias("neg_pos"),
                                               x["pos"].alias("pos"), x["sentence_class"].alias("cls")))
    return (_scored_rows(posts, scorer).where(F.size("s") > 0)
            .select("post_id", F.array_max(key).alias("m"))
            .select("post_id", F.col("m.pos").cast("int").alias("pos"), F.col("m.length").alias("length"),
                    F.col("m.cls").cast("int").alias("sentence_class"))
            .dropDuplicates(["post_id"]))


def document_scores(posts: DataFrame, scorer=T.lexicon_scorer) -> DataFrame:
    """Per post: ``user_id``, sentence count, Σ class·length, Σ length."""
    return (_scored_rows(posts, scorer).select("post_id", "user_id", T.weighted_sums(F.col("s")).alias("w"))
            .select("post_id", "user_id", "w.sentences", "w.class_length", "w.length")
            .dropDuplicates(["post_id"]))


def document_sentiment(posts: DataFrame, policy: str = "corrected", scorer=T.lexicon_scorer) -> DataFrame:
    """``(post_id, score, label)``: length-weighted mean sentence class and its label."""
    score = T.weighted_score(F.col("class_length"), F.col("length"))
    return (document_scores(posts, scorer).select("post_id", score.alias("score"))
            .select("post_id", "score", T.sentiment_label(F.col("score"), policy).alias("label")))


def document_sentiment_literal(posts: DataFrame) -> DataFrame:
    return document_sentiment(posts, policy="literal")


def sentiment_label_counts(posts: DataFrame, policy: str = "corrected") -> DataFrame:
    """Posts per label, all four labels present."""
    counts = document_sentiment(posts, policy).groupBy("label").agg(F.count("*").alias("n"))
    labels = posts.sparkSession.range(1).select(F.explode(F.array(*[F.lit(x) for x in T.LABELS])).alias("label"))
    return labels.join(counts, "label", "left").select("label", F.coalesce("n", F.lit(0)).cast("bigint").alias("posts"))


def user_post_sentiment(posts: DataFrame, policy: str = "corrected") -> DataFrame:
    """Per author: posts, sentences and the length-weighted score over all of them."""
    per_user = document_scores(posts).groupBy("user_id").agg(
        F.count("*").alias("posts"), F.sum("sentences").alias("sentences"),
        F.sum("class_length").alias("class_length"), F.sum("length").alias("length"))
    score = T.weighted_score(F.col("class_length"), F.col("length"))
    return per_user.select("user_id", F.col("posts").cast("bigint"), F.col("sentences").cast("bigint"),
                           score.alias("score")).withColumn("label", T.sentiment_label(F.col("score"), policy))


def write_word_count(counts: DataFrame, path: str) -> None:
    """Lines ``word<TAB>count`` into an output folder."""
    write_lines(counts, F.concat_ws("\t", "word", F.col("count").cast("string")), path)


def write_document_sentiment(df: DataFrame, path: str) -> None:
    write_table(df, path)


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "posts")


def run_text_word_count(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return saved(text_word_count(tables.load(spark, folder, "text_lines")), write_word_count, out)


def run_word_count(spark, folder, out: str | None = None):
    result = word_count(_posts(spark, folder))
    return saved(result, write_word_count, out)


def run_word_count_with_empty(spark, folder):
    return word_count_with_empty(_posts(spark, folder))


def run_top_words(spark, folder):
    return top_words(_posts(spark, folder))


def run_post_sentences(spark, folder):
    return post_sentences(_posts(spark, folder))


def run_sentence_classes(spark, folder):
    return sentence_classes(_posts(spark, folder))


def run_longest_sentence_class(spark, folder):
    return longest_sentence_class(_posts(spark, folder))


def run_document_sentiment(spark, folder, out: str | None = None):
    result = document_sentiment(_posts(spark, folder))
    return saved(result, write_document_sentiment, out)


def run_document_sentiment_literal(spark, folder):
    return document_sentiment_literal(_posts(spark, folder))


def run_sentiment_label_counts(spark, folder):
    return sentiment_label_counts(_posts(spark, folder))


def run_user_post_sentiment(spark, folder):
    return user_post_sentiment(_posts(spark, folder))


# Reference SQL (DuckDB).
_POSTS = "p AS (SELECT DISTINCT ON (post_id) * FROM posts ORDER BY post_id)"

_SENTENCES = _POSTS + r""", raw AS (
  SELECT post_id, user_id,
         regexp_extract_all(coalesce(text, ''), '[^ \t\n\r.!?][^.!?]*[.!?]*') AS ss FROM p
), sent AS (
  SELECT post_id, user_id, CAST(generate_subscripts(ss, 1) - 1 AS INTEGER) AS pos, unnest(ss) AS sentence FROM raw
), cls AS (
  SELECT post_id, user_id, pos, sentence, CAST(length(sentence) AS INTEGER) AS length,
         CAST(len(list_filter(regexp_extract_all(lower(sentence), '[a-z]+'),
              lambda w: w IN ('good', 'great', 'love', 'happy', 'excellent', 'nice', 'wonderful'))) AS INTEGER) AS positive,
         CAST(len(list_filter(regexp_extract_all(lower(sentence), '[a-z]+'),
              lambda w: w IN ('bad', 'awful', 'hate', 'sad', 'terrible', 'poor', 'boring'))) AS INTEGER) AS negative
  FROM sent
), classes AS (
  SELECT *, CAST(least(greatest(2 + positive - negative, 0), 4) AS INTEGER) AS sentence_class FROM cls
), docs AS (
  SELECT p.post_id, p.user_id, count(c.pos) AS sentences,
         sum(c.sentence_class * c.length) AS class_length, sum(c.length) AS length
  FROM p LEFT JOIN classes c ON c.post_id = p.post_id GROUP BY p.post_id, p.user_id
), scored AS (
  SELECT post_id, user_id, CASE WHEN length > 0 THEN CAST(class_length AS DOUBLE) / length END AS score FROM docs
)"""

_CORRECTED = """CASE WHEN score IS NULL OR score <= 0 OR score >= 5 THEN 'Not Applicable'
            WHEN score < 1.6 THEN 'NEGATIVE' WHEN score <= 2 THEN 'Neutral' ELSE 'POSITIVE' END"""

WORD_COUNT_SQL = "WITH " + _POSTS + r"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(string_split_regex(coalesce(text, ''), '[ \n\r]+')) AS word FROM p)
WHERE word <> '' GROUP BY word"""

TOP_WORDS_SQL = "WITH " + _POSTS + r""", wc AS (
  SELECT word, count(*) AS count
  FROM (SELECT unnest(string_split_regex(coalesce(text, ''), '[ \n\r]+')) AS word FROM p)
  WHERE word <> '' GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, CAST(count AS BIGINT) AS count
FROM wc ORDER BY count DESC, word LIMIT 10"""

WORD_COUNT_WITH_EMPTY_SQL = "WITH " + _POSTS + r""", lines AS (
  SELECT unnest(string_split(text, chr(10))) AS line FROM p WHERE text IS NOT NULL
), toks AS (
  SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM lines
)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM toks GROUP BY word"""

POST_SENTENCES_SQL = "WITH " + _SENTENCES + """
SELECT post_id, pos, sentence, length FROM classes"""

SENTENCE_CLASSES_SQL = "WITH " + _SENTENCES + """
SELECT post_id, pos, length, positive, negative, sentence_class FROM classes"""

LONGEST_SENTENCE_CLASS_SQL = "WITH " + _SENTENCES + """
SELECT post_id, pos, length, sentence_class FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY length DESC, pos) AS rn FROM classes
) WHERE rn = 1"""

DOCUMENT_SENTIMENT_SQL = "WITH " + _SENTENCES + """
SELECT post_id, score, """ + _CORRECTED + """ AS label FROM scored"""

DOCUMENT_SENTIMENT_LITERAL_SQL = "WITH " + _SENTENCES + """
SELECT post_id, score,
       CASE WHEN score IS NULL THEN 'Not Applicable' WHEN score <= 2 THEN 'Neutral'
            WHEN score < 5 THEN 'POSITIVE' ELSE 'Not Applicable' END AS label
FROM scored"""

SENTIMENT_LABEL_COUNTS_SQL = "WITH " + _SENTENCES + """, labelled AS (
  SELECT post_id, """ + _CORRECTED + """ AS label FROM scored
)
SELECT l.label, CAST(count(x.post_id) AS BIGINT) AS posts
FROM (VALUES ('NEGATIVE'), ('Neutral'), ('POSITIVE'), ('Not Applicable')) l(label)
LEFT JOIN labelled x ON x.label = l.label GROUP BY l.label"""

USER_POST_SENTIMENT_SQL = "WITH " + _SENTENCES + """, users AS (
  SELECT user_id, count(*) AS posts, sum(sentences) AS sentences, sum(class_length) AS class_length,
         sum(length) AS length
  FROM docs GROUP BY user_id
), s AS (
  SELECT user_id, posts, sentences, CASE WHEN length > 0 THEN CAST(class_length AS DOUBLE) / length END AS score
  FROM users
)
SELECT user_id, CAST(posts AS BIGINT) AS posts, CAST(sentences AS BIGINT) AS sentences, score,
       """ + _CORRECTED + """ AS label
FROM s"""
