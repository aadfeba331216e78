"""Grouping operators that stay correct and balanced when one group is huge.

The "winner per group" operators never put a whole group into one task: rows
are ranked within each input task first, so only the leaders of each travel.
Group means are stored before they are joined back; their size is then known,
and a small table is broadcast instead of shuffling every row of a hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.operators.slices import before_slice, join_slices, stored_slices
from corvid.session import work_path


def _keys(keys: Sequence[str] | str) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def group_max(df: DataFrame, keys: Sequence[str] | str, value: str, out: str | None = None) -> DataFrame:
    """Maximum of ``value`` per key (NULL values ignored)."""
    keys = _keys(keys)
    return df.groupBy(*keys).agg(F.max(value).alias(out or value))


def top_rows_per_group(df: DataFrame, keys: Sequence[str] | str, value: str) -> DataFrame:
    """Every row whose ``value`` equals its group's maximum (ties all kept,
    repeated rows kept).  Rows with a NULL key or value never qualify.
    """
    keys = _keys(keys)
    kept = df.dropna(subset=[*keys, value])
    place = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(value)))
    return kept.withColumn("_place", place).where("_place = 1").drop("_place")


def argmax_by(
    df: DataFrame, keys: Sequence[str] | str, value: str, payload: Sequence[str] | str
) -> DataFrame:
    """One winning row per key: the greatest ``value``; among ties the
    greatest payload.

    The tied rows come from :func:`top_rows_per_group`, and only those winners
    meet the payload comparison.  A single
    ``max(struct(value, payload))`` over all rows would need a sort-based
    aggregate of the whole input whenever the payload holds strings.
    """
    keys = _keys(keys)
    payload = _keys(payload)
    winners = top_rows_per_group(df, keys, value)
    best = F.max(F.struct(*[F.col(p) for p in payload])).alias("_best")
    out = winners.groupBy(*keys, value).agg(best)
    return out.select(*keys, value, *[F.col(f"_best.{p}").alias(p) for p in payload])


def argmin_by(
    df: DataFrame, keys: Sequence[str] | str, value: str, payload: Sequence[str] | str
) -> DataFrame:
    """One row per key with the smallest ``value``; among ties the smallest
    payload (same plan shape as :func:`argmax_by`)."""
    keys = _keys(keys)
    payload = _keys(payload)
    kept = df.dropna(subset=[*keys, value])
    place = F.rank().over(Window.partitionBy(*keys).orderBy(value))
    winners = kept.withColumn("_place", place).where("_place = 1").drop("_place")
    best = F.min(F.struct(*[F.col(p) for p in payload])).alias("_best")
    out = winners.groupBy(*keys, value).agg(best)
    return out.select(*keys, value, *[F.col(f"_best.{p}").alias(p) for p in payload])


def top_values_list(
    df: DataFrame, keys: Sequence[str] | str, value: str, payload: str, out: str
) -> DataFrame:
    """One row per key: the maximum ``value`` and the sorted distinct
    ``payload`` values of the rows that reach it.

    Tied rows are de-duplicated before the list is built, so each list holds
    distinct payloads only.
    """
    keys = _keys(keys)
    winners = top_rows_per_group(df, keys, value).select(*keys, value, payload).distinct()
    return winners.groupBy(*keys, value).agg(F.sort_array(F.collect_list(payload)).alias(out))


def relative_to_group_mean(
    df: DataFrame, keys: Sequence[str] | str, value: str, out: str = "relative"
) -> DataFrame:
    """``value / group mean`` for rows of groups whose mean is above 0.

    The means are a partial aggregate (one row per group), stored and joined
    back on the keys.  Rows with a NULL key or value are skipped.
    """
    keys = _keys(keys)
    kept = df.dropna(subset=[*keys, value])
    means = kept.groupBy(*keys).agg(F.avg(value).alias("_mean")).where(F.col("_mean") > 0)
    path = work_path(df.sparkSession, "group_means")
    means.write.parquet(path)
    means = df.sparkSession.read.schema(means.schema).parquet(path)
    return kept.join(means, on=keys, how="inner").withColumn(out, F.col(value) / F.col("_mean")).drop("_mean")


def _half_sum(lo: Column, hi: Column, dtype) -> Column:
    # Mean of the two middle values, exact for decimals, then as a double.
    from pyspark.sql.types import DecimalType

    if isinstance(dtype, DecimalType):
        return ((lo + hi) / F.lit(2)).cast("double")
    return lo.cast("double") + (hi.cast("double") - lo.cast("double")) / 2.0


def summarize_with_median(
    df: DataFrame,
    keys: Sequence[str] | str,
    value: str,
    n: str | None = "n",
    avg: str | None = "avg",
    median: str = "median",
    stddev: str | None = None,
) -> DataFrame:
    """Per key: row count, mean and exact median of ``value`` (NULLs ignored).

    The median is found on a frequency table: rows are first counted per
    ``(key, value)`` with a map-side combine.  The counts are sorted over all
    tasks, their sums per slice tell which slice holds the middle, and only that
    one is ranked.  So no task needs all values of a group.  An even count gives the mean of the two middle
    values (1.01 and 1.02 give 1.015), computed exactly for decimals.
    Mean and median are doubles.  ``stddev`` adds the population standard
    deviation, computed from exact sums of values and squares (decimal
    arithmetic, so large groups neither overflow nor lose digits).
    """
    keys = _keys(keys)
    dtype = df.schema[value].dataType
    freq = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    freq = stored_slices(freq, keys, ["_v"])
    sums = {"_in": F.sum("_c"), "_sum": F.sum(F.col("_v") * F.col("_c"))}
    if stddev:
        v = F.col("_v").cast("decimal(38,6)")
        sums["_sq"] = F.sum(v * v * F.col("_c"))
    slices = freq.groupBy(*keys, "slice").agg(*[total.alias(name) for name, total in sums.items()])
    group = Window.partitionBy(*keys)
    totals = {"_n": "_in"} | {name: name for name in sums if name != "_in"}
    slices = slices.withColumn("_before", before_slice("_in", keys)).withColumns({out: F.sum(name).over(group) for out, name in totals.items()})
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    middle = slices.where((F.col("_before") < hi_rank) & (F.col("_before") + F.col("_in") >= lo_rank)).drop("_in")
    ranked = join_slices(freq, middle, keys)
    running = Window.partitionBy(*keys, "slice").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("_cum", F.col("_before") + F.sum("_c").over(running))
    stats = ranked.groupBy(*keys).agg(
        *[F.first(name).alias(name) for name in totals],
        F.min(F.when(F.col("_cum") >= lo_rank, F.col("_v"))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi_rank, F.col("_v"))).alias("_hi"),
    )
    cols = [*keys]
    if n:
        cols.append(F.col("_n").alias(n))
    if avg:
        # The exact sum (decimal for money) is divided as a double: decimal
        # division would cap the scale at six digits.
        cols.append((F.col("_sum").cast("double") / F.col("_n")).alias(avg))
    cols.append(_half_sum(F.col("_lo"), F.col("_hi"), dtype).alias(median))
    if stddev:
        total = F.col("_sum").cast("decimal(38,6)")
        spread = (F.col("_sq") * F.col("_n") - total * total).cast("double")
        cols.append(F.sqrt(F.greatest(spread, F.lit(0.0)) / (F.col("_n").cast("double") ** 2)).alias(stddev))
    return stats.select(*cols)


def flag_membership(
    df: DataFrame, expr: Column, lookup: DataFrame, lookup_col: str, out: str, broadcast: bool = False
) -> DataFrame:
    """Add ``out`` = 1 when ``expr`` is in ``lookup[lookup_col]``, else 0
    (also for NULL).  The lookup is de-duplicated first, so a value listed
    twice never multiplies rows.  ``broadcast`` should be set only when the
    lookup's size is bounded (e.g. it comes from a parameter list)."""
    values = lookup.select(F.col(lookup_col).alias("_member")).where(F.col("_member").isNotNull()).distinct()
    values = values.withColumn("_hit", F.lit(1))
    if broadcast:
        values = F.broadcast(values)
    joined = df.withColumn("_probe", expr).join(values, F.col("_probe") == F.col("_member"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_hit"), F.lit(0)).cast("int")).drop("_probe", "_member", "_hit")


def with_previous_day(
    df: DataFrame, key: str, date: str, value: str, out: str
) -> DataFrame:
    """Attach ``value`` of the same ``key`` exactly one calendar day earlier;
    rows without such a day are dropped.  An equi-join on ``(key, date - 1)``
    (a plain ``lag`` would be wrong across gaps)."""
    prev = df.select(
        F.col(key).alias("_k"), F.date_add(F.col(date), 1).alias("_d"), F.col(value).alias(out)
    )
    joined = df.join(prev, (F.col(key) == F.col("_k")) & (F.col(date) == F.col("_d")), "inner")
    return joined.drop("_k", "_d")


def expand_copies(df: DataFrame, copies: str) -> DataFrame:
    """Repeat each row ``copies`` times (and drop that column)."""
    return df.withColumn("_k", F.explode(F.sequence(F.lit(1), F.col(copies).cast("int")))).drop("_k", copies)


def pair_measures(
    df: DataFrame,
    keys: Sequence[str],
    kind: str,
    value: str,
    a: str,
    b: str,
    out_a: str,
    out_b: str,
    copies: str | None = None,
) -> DataFrame:
    """Two measurement kinds of one key side by side.

    Every row of kind ``a`` pairs with every row of kind ``b`` of the same
    key (repeated readings multiply); keys lacking either kind give nothing.
    Readings are first counted per (key, kind, value) with a map-side
    combine, so copies of a reading never multiply before the join, which
    sees distinct values only.  With ``copies`` the distinct pairs are
    returned with that column holding how many reading pairs each stands
    for; without it every reading pair is a row.
    """
    keys = list(keys)
    counts = (
        df.where(F.col(kind).isin(a, b))
        .groupBy(*keys, kind, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    left = counts.where(F.col(kind) == a).select(*keys, F.col(value).alias(out_a), F.col("_c").alias("_ca"))
    right = counts.where(F.col(kind) == b).select(*keys, F.col(value).alias(out_b), F.col("_c").alias("_cb"))
    pairs = left.join(right, keys, "inner").select(*keys, out_a, out_b, (F.col("_ca") * F.col("_cb")).alias("_copies"))
    if copies:
        return pairs.withColumnRenamed("_copies", copies)
    return expand_copies(pairs, "_copies")


def steps_to_threshold(
    df: DataFrame, key: str, order: str, value: str, threshold: float, steps: str = "steps", at: str = "reached"
) -> DataFrame:
    """Per key, the 1-based position (in ``order``) of the first row at which
    the running sum of ``value`` reaches ``threshold``, and that row's
    ``order`` value; both NULL when it never does.

    Rows are sorted over all tasks.  The sums of each slice tell in which one a
    key reaches the threshold, and only that slice is added up row by row.
    """
    rows = stored_slices(df.select(key, F.col(order).alias("_at"), F.col(value).alias("_v")), [key], ["_at"])
    within = Window.partitionBy(key, "slice").orderBy("_at")
    so_far = F.coalesce(F.sum("_v").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    added = rows.withColumns({"_cum": so_far, "_pos": F.row_number().over(within)})
    slices = added.groupBy(key, "slice").agg(F.count("*").alias("_rows"), F.sum("_v").alias("_sum"), F.max("_cum").alias("_peak"))
    slices = slices.withColumns({"_rows_before": before_slice("_rows", [key]), "_before": before_slice("_sum", [key])})
    reaches = F.when(F.col("_before") + F.col("_peak") >= threshold, F.struct("slice", "_rows_before", "_before"))
    first = slices.groupBy(key).agg(F.min(reaches).alias("_first")).select(key, "_first.*")
    hits = join_slices(added, first.where("slice IS NOT NULL"), [key]).where(F.col("_before") + F.col("_cum") >= threshold)
    hits = hits.select(key, (F.col("_rows_before") + F.col("_pos")).alias(steps), F.col("_at").alias(at))
    never = first.where("slice IS NULL").select(key, F.lit(None).cast("long").alias(steps), F.lit(None).cast(df.schema[order].dataType).alias(at))
    found = hits.groupBy(key).agg(F.min(F.struct(steps, at)).alias("_hit"))
    return found.select(key, F.col(f"_hit.{steps}").cast("long").alias(steps), F.col(f"_hit.{at}").alias(at)).unionAll(never)
