"""Word counts over a text corpus and over comment bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.text import count_tokens, token_array
from corvid.plans.common import output_path, read_back
from corvid.sources.files import write_lines
from corvid.sources.tables import read_table

WORD_COUNT_RAW_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f\v]+')) AS word FROM documents)
WHERE word <> ''
GROUP BY word
ORDER BY word
"""

WORD_COUNT_SQL = r"""
-- Lower-casing follows the full Unicode mapping: dotted capital I becomes
-- "i" plus a combining dot, and a word-final sigma becomes the final form.
SELECT lw AS word, count(*) AS n
FROM (
  SELECT regexp_replace(lower(replace(word, 'İ', 'i̇')), '(\pL)σ$', '\1ς') AS lw
  FROM (SELECT unnest(regexp_split_to_array(text, '[[:punct:][:space:]]+')) AS word FROM documents)
  WHERE word <> ''
)
GROUP BY lw
"""

COMMENT_WORD_COUNT_SQL = r"""
WITH chosen AS (
  SELECT id, body
  FROM (SELECT id, body, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, body DESC NULLS LAST) AS rn
        FROM comments)
  WHERE rn = 1
)
SELECT lw AS word, count(*) AS n
FROM (
  SELECT regexp_replace(lower(replace(word, 'İ', 'i̇')), '(\pL)σ$', '\1ς') AS lw
  FROM (SELECT unnest(regexp_split_to_array(body, '[[:punct:][:space:]]+')) AS word FROM chosen)
  WHERE word <> ''
)
GROUP BY lw
"""

COMMUNITY_KEYWORDS_SQL = r"""
WITH chosen AS (
  SELECT subreddit, body FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, subreddit DESC NULLS LAST, body DESC NULLS LAST
    ) AS rn FROM comments
  ) WHERE rn = 1 AND subreddit IS NOT NULL AND body IS NOT NULL AND body <> '[deleted]'
),
counts AS (
  SELECT subreddit, regexp_replace(lower(replace(word, 'İ', 'i̇')), '(\pL)σ$', '\1ς') AS word, count(*) AS n
  FROM (SELECT subreddit, unnest(regexp_split_to_array(body, '[[:punct:][:space:]]+')) AS word FROM chosen)
  WHERE word <> '' GROUP BY ALL
),
sums AS (
  SELECT *, sum(n) OVER (PARTITION BY word) - n AS m, sum(n) OVER (PARTITION BY subreddit)::DOUBLE / sum(n) OVER () AS share FROM counts
),
scored AS (
  SELECT subreddit, word, n, 2 * (n * ln(n / ((n + m) * share)) + CASE WHEN m > 0 THEN m * ln(m / ((n + m) * (1 - share))) ELSE 0 END) AS keyness
  FROM sums WHERE n > (n + m) * share
),
placed AS (SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY round(keyness, 7) DESC, word) AS position FROM scored)
SELECT subreddit, position::INTEGER AS position, word, n, keyness::DOUBLE AS keyness FROM placed WHERE position <= 10
"""


def word_count_raw(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` for every white-space token, case kept, sorted by word."""
    return count_tokens(docs, text, "whitespace").orderBy("word")


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` for lower-cased words split on white space and ASCII punctuation."""
    return count_tokens(docs, text, "words")


def latest_bodies(comments: DataFrame) -> DataFrame:
    """One body per comment id: the newest crawl (greatest ``retrieved_on``),
    ties broken by the greatest body (NULL lowest)."""
    best = F.max(F.struct(F.col("retrieved_on"), F.col("body"))).alias("_v")
    return comments.groupBy("id").agg(best).select("id", F.col("_v.body").alias("body"))


def comment_word_count(comments: DataFrame) -> DataFrame:
    """Word counts over the chosen body of each distinct comment."""
    return count_tokens(latest_bodies(comments), "body", "words")


def community_keywords(comments: DataFrame, k: int = 10) -> DataFrame:
    """``subreddit, position, word, n, keyness``: the ``k`` words that each community uses most
    noticeably more than all others together, by log-likelihood ratio.

    Each comment counts once, in its newest crawl.  Words are counted per community
    first; what follows works on those counts.
    """
    version = F.max(F.struct("retrieved_on", "subreddit", "body")).alias("v")
    chosen = comments.groupBy("id").agg(version).select("v.subreddit", "v.body").where("subreddit IS NOT NULL AND body <> '[deleted]'")
    tokens = chosen.select("subreddit", F.explode(token_array(F.col("body"), "words")).alias("word")).where("word <> ''")
    counts = tokens.groupBy("subreddit", F.lower("word").alias("word")).agg(F.count("*").alias("n"))
    path = output_path(comments.sparkSession, "community_words")
    counts.write.parquet(path)
    counts = read_back(comments.sparkSession, "parquet", path, "subreddit string, word string, n bigint")

    everyone = counts.agg(F.sum("n")).scalar()
    shares = counts.groupBy("subreddit").agg((F.sum("n") / everyone).alias("share"))
    words = counts.groupBy("word").agg(F.sum("n").alias("all"))
    both = counts.join(words, "word").join(shares, "subreddit").withColumn("m", F.col("all") - F.col("n"))
    expected, others = F.col("all") * F.col("share"), F.col("all") * (1 - F.col("share"))
    rest = F.when(F.col("m") > 0, F.col("m") * F.log(F.col("m") / others)).otherwise(0.0)
    scored = both.where(F.col("n") > expected).withColumn("keyness", 2 * (F.col("n") * F.log(F.col("n") / expected) + rest))
    # Rounding lets values tie that differ by arithmetic only.
    place = F.row_number().over(Window.partitionBy("subreddit").orderBy(F.round("keyness", 7).desc(), "word")).alias("position")
    return scored.select("subreddit", place, "word", "n", "keyness").where(F.col("position") <= k)


def _write_word_lines(spark: SparkSession, counts: DataFrame, name: str, output: str | None, in_order: bool = False) -> DataFrame:
    # Count once into a typed table: a text file read back would lose a byte
    # order mark at its start.
    rows = output_path(spark, f"{name}_rows")
    counts.write.parquet(rows)
    stored = read_back(spark, "parquet", rows)
    stored = stored.orderBy("word") if in_order else stored
    write_lines(stored, output_path(spark, name, output), sep=" ", mode="overwrite")
    return stored


def run_word_count_raw(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Count raw tokens of ``documents.text``; writes ``word count`` lines."""
    docs = read_table(spark, tables_dir, "documents", ["text"])
    counts = count_tokens(docs, "text", "whitespace")
    return _write_word_lines(spark, counts, "word_count_raw", output, in_order=True)


def run_word_count(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Count lower-cased words of ``documents.text``; writes ``word count`` lines."""
    docs = read_table(spark, tables_dir, "documents", ["text"])
    return _write_word_lines(spark, word_count(docs), "word_count", output)


def run_comment_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    comments = read_table(spark, tables_dir, "comments", ["id", "retrieved_on", "body"])
    return comment_word_count(comments)


def run_community_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return community_keywords(read_table(spark, tables_dir, "comments", ["id", "retrieved_on", "subreddit", "body"]))
