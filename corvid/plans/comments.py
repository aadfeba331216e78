"""Forum comment jobs: community means, routing by sign, relative scores,
validation into a typed table and last-write-wins merging of crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.operators.graph import tree_depths
from corvid.operators.grouping import relative_to_group_mean, summarize_with_median
from corvid.plans.common import output_path, read_back
from corvid.session import work_path
from corvid.sources.files import parse_json_lines, write_json, write_routed
from corvid.sources.merge_store import MergeStore
from corvid.sources.store import upsert_by_key
from corvid.sources.tables import COMMENT_SCHEMA, read_table

COMMUNITY_AVERAGES_SQL = """
SELECT subreddit, CAST(avg(score) AS DOUBLE) AS avg_score
FROM comments
WHERE subreddit IS NOT NULL AND score IS NOT NULL
GROUP BY subreddit
"""

RELATED_COMMUNITIES_SQL = """
WITH m AS (
  SELECT DISTINCT subreddit, author FROM comments
  WHERE subreddit IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'
),
s AS (SELECT subreddit, count(*) AS size FROM m GROUP BY subreddit),
p AS (
  SELECT a.subreddit AS community_a, b.subreddit AS community_b, count(*) AS shared
  FROM m a JOIN m b ON a.author = b.author AND a.subreddit < b.subreddit GROUP BY ALL
)
SELECT community_a, community_b, shared, shared / (sa.size + sb.size - shared) AS jaccard
FROM p JOIN s sa ON community_a = sa.subreddit JOIN s sb ON community_b = sb.subreddit
"""

SPLIT_COMMENTS_SQL = """
SELECT subreddit, score, author, CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS polarity
FROM comments
WHERE subreddit IS NOT NULL AND score IS NOT NULL AND contains(lower(subreddit), 'e')
"""

RELATIVE_SCORES_SQL = """
WITH kept AS (SELECT subreddit, score, author FROM comments WHERE subreddit IS NOT NULL AND score IS NOT NULL),
means AS (SELECT subreddit, avg(score) AS mean FROM kept GROUP BY subreddit HAVING avg(score) > 0)
SELECT CAST(k.score AS DOUBLE) / m.mean AS relative_score, k.author
FROM kept k JOIN means m ON k.subreddit = m.subreddit
ORDER BY relative_score DESC
"""

BEST_RELATIVE_COMMENT_SQL = """
WITH kept AS (SELECT subreddit, id, author, score FROM comments WHERE subreddit IS NOT NULL AND score IS NOT NULL),
g AS (SELECT subreddit, avg(score) AS mean, max(score) AS top FROM kept GROUP BY subreddit HAVING avg(score) > 0)
SELECT DISTINCT k.subreddit, k.id, k.author, k.score, CAST(k.score AS DOUBLE) / g.mean AS relative_score
FROM kept k JOIN g ON k.subreddit = g.subreddit AND k.score = g.top
"""

CLEAN_COMMENTS_SQL = r"""
SELECT id, subreddit, author, score,
       make_timestamp(CAST(regexp_extract(created_utc, '([0-9]+)', 1) AS BIGINT) * 1000000) AS created
FROM comments
WHERE subreddit IS NOT NULL AND score IS NOT NULL
  AND regexp_matches(created_utc, '^[ \t\n\r\f\v]*[0-9]+[ \t\n\r\f\v]*$')
"""

COMMUNITY_DAILY_ACTIVITY_SQL = r"""
SELECT subreddit, CAST(make_timestamp(CAST(regexp_extract(created_utc, '([0-9]+)', 1) AS BIGINT) * 1000000) AS DATE) AS day,
       count(*) AS comments, count(DISTINCT author) AS authors
FROM comments
WHERE subreddit IS NOT NULL AND score IS NOT NULL
  AND regexp_matches(created_utc, '^[ 	

]*[0-9]+[ 	

]*$')
GROUP BY 1, 2
"""

LATEST_COMMENT_VERSIONS_SQL = """
SELECT id, subreddit, author, score, retrieved_on, edited
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, score DESC NULLS LAST,
         subreddit DESC NULLS LAST, author DESC NULLS LAST, edited DESC NULLS LAST) AS rn
  FROM comments
)
WHERE rn = 1
"""

COMMUNITY_SCORE_SPREAD_SQL = """
SELECT subreddit, count(*) AS n, avg(score) AS avg_score,
       quantile_cont(score, 0.5) AS median_score, stddev_pop(score) AS stddev_score
FROM comments
WHERE subreddit IS NOT NULL AND score IS NOT NULL
GROUP BY subreddit
"""

COMMENT_REPLY_DEPTH_SQL = """
WITH RECURSIVE latest AS (
  SELECT id, parent_id, link_id FROM (
    SELECT id, parent_id, link_id,
           row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, parent_id DESC, link_id DESC) AS rn
    FROM comments)
  WHERE rn = 1
),
walk(name, depth) AS (
  SELECT 't1_' || id, 0 FROM latest WHERE starts_with(parent_id, 't3_')
  UNION ALL
  SELECT 't1_' || l.id, w.depth + 1 FROM latest l JOIN walk w ON l.parent_id = w.name
)
SELECT l.id, l.link_id, CAST(w.depth AS INTEGER) AS depth
FROM latest l LEFT JOIN walk w ON 't1_' || l.id = w.name
"""

# Fields of a raw comment dump that are loaded.
DUMP_SCHEMA = "id string, subreddit string, author string, score bigint, created_utc string, body string"

# Comment columns kept by the merged (last-write-wins) comment table.
VERSION_COLUMNS = ["id", "subreddit", "author", "score", "retrieved_on", "edited"]
VERSION_SCHEMA = T.StructType([COMMENT_SCHEMA[name] for name in VERSION_COLUMNS])
_WS = r"[ \t\n\r\f\u000B]"
EPOCH_SECONDS_PATTERN = rf"^{_WS}*([0-9]+){_WS}*\z"
# The end of the year 9999, the last second that a timestamp can name.
LAST_SECOND = 253_402_300_799
CLEAN_COLUMNS = ["id", "subreddit", "author", "score", "created"]


def scored(comments: DataFrame) -> DataFrame:
    """Rows that have both a community and a score."""
    return comments.where(F.col("subreddit").isNotNull() & F.col("score").isNotNull())


def community_averages(comments: DataFrame) -> DataFrame:
    """``subreddit, avg_score``: mean score per community (exact names).

    A partial aggregate per task and one shuffle of (sum, count) pairs, so a
    community holding a large share of all rows costs no extra.
    """
    return scored(comments).groupBy("subreddit").agg(F.avg("score").cast("double").alias("avg_score"))


def community_score_spread(comments: DataFrame) -> DataFrame:
    """``subreddit, n, avg_score, median_score, stddev_score`` per community:
    how scores are spread, not only their mean.  Every scored row counts;
    the median is exact and the standard deviation is the population one.
    One frequency table per community feeds all four figures."""
    return summarize_with_median(
        scored(comments), "subreddit", "score", n="n", avg="avg_score", median="median_score", stddev="stddev_score"
    )


def split_comments(comments: DataFrame, contains: str = "e") -> DataFrame:
    """Comments of communities whose lower-cased name contains ``contains``,
    with ``polarity`` positive (score > 0) or negative (zero included)."""
    kept = scored(comments).where(F.lower("subreddit").contains(contains))
    polarity = F.when(F.col("score") > 0, "positive").otherwise("negative")
    return kept.select("subreddit", "score", "author", polarity.alias("polarity"))


def relative_scores(comments: DataFrame) -> DataFrame:
    """``relative_score, author``: score over the community mean for
    communities with a positive mean, highest first."""
    kept = scored(comments).select("subreddit", "score", "author", F.xxhash64("id", "author", "score").alias("_tie"))
    rel = relative_to_group_mean(kept, "subreddit", "score")
    # Equal scores are common in a busy community; the hash tie-breaker lets
    # the range partitioning of the sort split them over several tasks.
    ranked = rel.select(F.col("relative").cast("double").alias("relative_score"), "author", "_tie")
    return ranked.orderBy(F.col("relative_score").desc(), "_tie").drop("_tie")


def best_relative_comment(comments: DataFrame) -> DataFrame:
    """Per community with a positive mean, the distinct comments whose score
    is the community maximum, with ``relative_score = score / mean``.

    Mean and maximum come from one partial aggregate; winners are found by
    an equi-join on ``(subreddit, score)``, which keeps a hot community
    spread over many tasks.
    """
    kept = scored(comments).select("subreddit", "id", "author", "score")
    stats = (
        kept.groupBy("subreddit")
        .agg(F.avg("score").alias("_mean"), F.max("score").alias("score"))
        .where(F.col("_mean") > 0)
    )
    winners = kept.join(stats, ["subreddit", "score"]).select(
        "subreddit", "id", "author", "score", (F.col("score") / F.col("_mean")).cast("double").alias("relative_score")
    )
    return winners.distinct()


def tag_comments(comments: DataFrame) -> DataFrame:
    """Raw comments with ``created`` (UTC, no zone) and ``reason``, the first field that
    makes the row unusable (null for valid rows); see :func:`validate_comments`."""
    digits = F.regexp_extract(F.col("created_utc"), EPOCH_SECONDS_PATTERN, 1)
    seconds = F.when(digits != "", digits.try_cast("long"))
    seconds = F.when(seconds <= LAST_SECOND, seconds)
    reason = (
        F.when(F.col("subreddit").isNull(), "subreddit")
        .when(F.col("score").isNull(), "score")
        .when(seconds.isNull(), "created_utc")
    )
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return comments.withColumns({"created": F.timestamp_add("SECOND", seconds, epoch), "reason": reason})


def validate_comments(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw comments into ``(valid, quarantined)``.

    Valid rows have a community, a score and a whole number of epoch seconds
    in ``created_utc`` (surrounding white space allowed); they become ``id,
    subreddit, author, score, created`` (UTC, no zone).  Other rows keep
    every original column plus ``reason``, the first failing field.
    """
    tagged = tag_comments(comments)
    valid = tagged.where(F.col("reason").isNull()).select(CLEAN_COLUMNS)
    return valid, tagged.where(F.col("reason").isNotNull()).drop("created")


def community_daily_activity(comments: DataFrame) -> DataFrame:
    """``subreddit, day, comments, authors``: valid comments (as in
    :func:`validate_comments`) per community and UTC day of creation, with
    the number of distinct non-null authors; every valid row counts."""
    valid, _ = validate_comments(comments)
    return valid.groupBy("subreddit", F.to_date("created").alias("day")).agg(
        F.count(F.lit(1)).alias("comments"), F.countDistinct("author").alias("authors")
    )


def related_communities(comments: DataFrame) -> DataFrame:
    """``community_a, community_b, shared, jaccard`` per pair of communities with
    common authors: how many they share, and that number over the authors of
    either.  Rows without a community or a known author are skipped.

    Authors active in the same communities are counted together first, so pairs
    are formed once per set of communities.  Every pair formed is in the result.
    """
    known = comments.where(F.col("subreddit").isNotNull() & (F.col("author") != "[deleted]"))
    members = known.select("subreddit", "author").distinct()
    sets = members.groupBy("author").agg(F.sort_array(F.collect_list("subreddit")).alias("communities"))
    sets = sets.where(F.size("communities") > 1).groupBy("communities").agg(F.count(F.lit(1)).alias("n"))
    first = sets.select("communities", "n", F.posexplode("communities").alias("place", "community_a"))
    later = F.expr("slice(communities, place + 2, size(communities))")
    pairs = first.select("community_a", F.explode(later).alias("community_b"), "n")
    shared = pairs.groupBy("community_a", "community_b").agg(F.sum("n").alias("shared"))
    sizes = members.groupBy("subreddit").agg(F.count(F.lit(1)).alias("size"))
    both = shared.join(sizes.toDF("community_a", "size_a"), "community_a").join(sizes.toDF("community_b", "size_b"), "community_b")
    jaccard = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return both.select("community_a", "community_b", "shared", jaccard.alias("jaccard"))


def load_comment_dump(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Load a raw dump, one JSON object per line (column ``value``), by field name.

    Returns the stored tables of typed comments and of unreadable lines
    (``value``, unaltered).  Both are written in one pass under ``path``.
    """
    parsed = parse_json_lines(lines, DUMP_SCHEMA)
    parsed.withColumn("readable", F.col("value").isNull()).write.partitionBy("readable").parquet(path)
    stored = lines.sparkSession.read.schema(f"{DUMP_SCHEMA}, value string, readable boolean").parquet(path)
    return stored.where("readable").drop("value", "readable"), stored.where("not readable").select("value")


def merge_comment_versions(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Two tables of comments merged into one version of each: the newest ``retrieved_on``
    wins, then the greater score (NULL lowest)."""
    rows = upsert_by_key(stored.select(*VERSION_COLUMNS), arriving.select(*VERSION_COLUMNS), ["id"], [F.col("retrieved_on"), F.col("score")])
    return rows.select(*VERSION_COLUMNS)


def comment_store(spark: SparkSession, path: str) -> MergeStore:
    """The store of comments at ``path``, one version of each: the newest ``retrieved_on``
    wins, then the greater score, subreddit, author and edit (NULL lowest)."""
    return MergeStore(spark, path, VERSION_SCHEMA, ["id"], ["retrieved_on", "score"])


def run_community_averages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Mean score per community, written as JSON lines to ``output``."""
    comments = read_table(spark, tables_dir, "comments", ["subreddit", "score"])
    path = output_path(spark, "community_averages", output)
    write_json(community_averages(comments), path, mode="overwrite")
    return read_back(spark, "json", path, "subreddit string, avg_score double")


def run_split_comments(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Route comments into ``polarity=positive`` / ``polarity=negative``
    folders of JSON lines in a single pass."""
    comments = read_table(spark, tables_dir, "comments", ["subreddit", "score", "author"])
    path = output_path(spark, "split_comments", output)
    write_routed(split_comments(comments), path, "polarity", "json")
    back = read_back(spark, "json", path, "subreddit string, score bigint, author string, polarity string")
    return back.select("subreddit", "score", "author", "polarity")


def run_relative_scores(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Relative scores, written sorted (highest first) as Parquet.

    The stored order is read back by (score, file name, row index): the
    last two are unique per row, so re-sorting never piles equal scores
    into one task.
    """
    comments = read_table(spark, tables_dir, "comments", ["id", "subreddit", "score", "author"])
    path = output_path(spark, "relative_scores", output)
    relative_scores(comments).write.parquet(path)
    back = spark.read.parquet(path)
    order = [F.col("relative_score").desc(), F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return back.orderBy(*order).select("relative_score", "author")


def run_community_score_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return community_score_spread(read_table(spark, tables_dir, "comments", ["subreddit", "score"]))


def latest_threads(comments: DataFrame) -> DataFrame:
    """``id, parent_id, link_id`` of the newest crawl of each comment (ties:
    greatest parent, then link)."""
    best = F.max(F.struct("retrieved_on", "parent_id", "link_id")).alias("_v")
    return comments.groupBy("id").agg(best).select("id", "_v.parent_id", "_v.link_id")


def comment_reply_depth(spark: SparkSession, comments: DataFrame, work_dir: str) -> DataFrame:
    """``id, link_id, depth``: how deep each comment sits in its reply tree.

    A comment answering the link itself (parent ``t3_...``) is at depth 0; a
    reply to comment ``t1_<id>`` is one deeper than that comment.  A chain
    that reaches a missing comment or loops gives NULL.  Each id counts once,
    as its newest crawl.
    """
    threads = latest_threads(comments)
    nodes = threads.select(F.concat(F.lit("t1_"), F.col("id")).alias("node"), F.col("parent_id").alias("parent"))
    depths = tree_depths(spark, nodes, "t3_", work_dir)
    keyed = threads.withColumn("node", F.concat(F.lit("t1_"), F.col("id")))
    return keyed.join(depths, "node", "left").select("id", "link_id", "depth")


def run_comment_reply_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    comments = read_table(spark, tables_dir, "comments", ["id", "parent_id", "link_id", "retrieved_on"])
    return comment_reply_depth(spark, comments, work_path(spark, "reply_depth"))


def run_community_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["id", "subreddit", "author", "score", "created_utc"]
    return community_daily_activity(read_table(spark, tables_dir, "comments", cols))


def run_related_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_communities(read_table(spark, tables_dir, "comments", ["subreddit", "author"]))


def run_best_relative_comment(spark: SparkSession, tables_dir: str) -> DataFrame:
    comments = read_table(spark, tables_dir, "comments", ["subreddit", "id", "author", "score"])
    return best_relative_comment(comments)


def run_clean_comments(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Validate comments in one pass: valid rows to ``<output>/comments/outcome=valid`` (Parquet),
    invalid rows with all their columns and a reason to ``<output>/comments/outcome=quarantined``."""
    comments = read_table(spark, tables_dir, "comments")
    path = output_path(spark, "clean_comments", output) + "/comments"
    tagged = tag_comments(comments)
    valid = F.col("reason").isNull()
    # Valid rows keep the columns of the typed table only.
    kept = [F.col(c) if c in CLEAN_COLUMNS else F.when(~valid, F.col(c)).alias(c) for c in comments.columns]
    outcome = F.when(valid, "valid").otherwise("quarantined").alias("outcome")
    tagged.select(*kept, "created", "reason", outcome).write.partitionBy("outcome").parquet(path)
    stored = spark.read.schema(tagged.schema.add("outcome", "string")).parquet(path)
    return stored.where("outcome = 'valid'").select(CLEAN_COLUMNS)


def run_latest_comment_versions(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge all crawled comments into the comment store at ``store`` (a new one is created
    when none is given) and return what it holds then."""
    target = comment_store(spark, store or work_path(spark, "comment_store"))
    if store is None:
        target.create()
    target.merge(read_table(spark, tables_dir, "comments", VERSION_COLUMNS))
    return target.read()

