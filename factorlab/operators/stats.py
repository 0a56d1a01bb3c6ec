"""Grouped statistics built from Spark's built-in aggregates.

Every function aggregates with partial (map-side) combining, so a hot group is
pre-reduced on each task before its rows are shuffled.  Order statistics are
computed from per-group value counts: attempts and scores take few distinct
values, so the count table is tiny next to the rows it summarises.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlab.design import Z95


def mean_ci_aggs(value: str, mean_name: str = "mean", ci_name: str = "ci95",
                 n_name: str = "n") -> list[Column]:
    """Mean, 95% normal half-width 1.96*s/sqrt(n) with the sample deviation, and n.

    The half-width is 0 when n <= 1.  Rows are treated as independent, so the
    interval ignores any clustering (for example by participant).
    """
    v = F.col(value).cast("double")
    n = F.count(v)
    return [
        n.alias(n_name),
        F.avg(v).alias(mean_name),
        F.coalesce(F.lit(Z95) * F.stddev_samp(v) / F.sqrt(n), F.lit(0.0)).alias(ci_name),
    ]


def rank_column(metric: str | Column, order_col: str = "cell_order", digits: int = 9,
                partition: Sequence[str] = ()) -> Column:
    """1-based position by a metric ascending, NULLs last, ties by order_col,
    restarting in every group of `partition` when given.

    The metric is rounded before comparing so that summation order cannot swap
    two equal values.  Meant for per-cell results, which have at most 2^k rows
    (per group), so the window is bounded by the design size.
    """
    m = F.col(metric) if isinstance(metric, str) else metric
    w = Window.partitionBy(*partition) if partition else Window
    w = w.orderBy(F.round(m, digits).asc_nulls_last(), F.col(order_col).asc())
    return F.row_number().over(w).cast("int")


def pooled_mean_ci(n: str = "n", s: str = "s", ss: str = "ss") -> tuple[Column, Column]:
    """Mean and 95% half-width 1.96*s/sqrt(n) rebuilt from the count, sum and sum
    of squares of a group (sums as doubles: exact for whole numbers while below
    2^53, and without overflow beyond).  The half-width is 0 when n <= 1 and the
    mean NULL when n is 0, as with mean_ci_aggs."""
    nd = F.col(n).cast("double")
    var = (F.col(ss) - F.col(s) * (F.col(s) / nd)) / (nd - 1)
    return (F.col(s) / nd,
            F.when(F.col(n) > 1, F.lit(Z95) * F.sqrt(F.greatest(var, F.lit(0.0)) / nd)).otherwise(F.lit(0.0)))


def value_of_key(value: str, key: str, key_value, partition: Sequence[str] = ()) -> Column:
    """The value of `value` on the row whose `key` equals key_value, on every row
    (NULL when that row is absent).  Used on per-cell results to place the control
    cell beside each cell."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return F.max(F.when(F.col(key) == F.lit(key_value), F.col(value))).over(w)


def value_counts(df: DataFrame, keys: Sequence[str], value: str, count_name: str = "cnt") -> DataFrame:
    """Rows per (keys, value); the compact input of every order statistic."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(count_name))


def box_stats(counts: DataFrame, keys: Sequence[str], value: str, count_name: str = "cnt") -> DataFrame:
    """Box statistics per group from a value-count table.

    Quartiles are type 7 (linear interpolation between order statistics at
    (n-1)p), identical to the row-level result because `percentile` weights each
    value by its count.  Whiskers are the most extreme values within 1.5 IQR of
    the box; outliers counts the rows beyond the whiskers.

    Returns keys, n, mean, q1, median, q3, lower_whisker, upper_whisker, outliers,
    min_value, max_value, sd (sample standard deviation, NULL for one row).
    """
    v = F.col(value).cast("double")
    c = F.col(count_name)
    base = counts.groupBy(*keys).agg(
        F.sum(c).alias("n"),
        (F.sum(v * c) / F.sum(c)).alias("mean"),
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), c).alias("_q"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )
    base = base.select(
        *keys, "n", "mean",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        "min_value", "max_value",
    )
    iqr = F.col("q3") - F.col("q1")
    fences = base.withColumn("_lo", F.col("q1") - 1.5 * iqr).withColumn("_hi", F.col("q3") + 1.5 * iqr)
    joined = counts.join(fences.select(*keys, "_lo", "_hi", F.col("mean").alias("_m")), list(keys), "inner")
    whiskers = joined.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), c).otherwise(F.lit(0))).alias("outliers"),
        # Squared deviations from the group mean (two-pass variance).
        F.sum((v - F.col("_m")) * (v - F.col("_m")) * c).alias("_ss"),
    )
    out = fences.join(whiskers, list(keys), "inner")
    var = F.col("_ss") / (F.col("n").cast("double") - 1)
    return out.select(
        *keys, F.col("n").cast("bigint").alias("n"), "mean", "q1", "median", "q3",
        "lower_whisker", "upper_whisker", F.col("outliers").cast("bigint").alias("outliers"),
        "min_value", "max_value",
        F.when(F.col("n") > 1, F.sqrt(var)).alias("sd"),
    )


def outlier_values(counts: DataFrame, keys: Sequence[str], value: str, count_name: str = "cnt") -> DataFrame:
    """One row per group and distinct value strictly outside the group's 1.5 IQR
    fences, with side 'low' or 'high' and the number of rows holding it."""
    v = F.col(value).cast("double")
    c = F.col(count_name)
    q = counts.groupBy(*keys).agg(
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.75)), c).alias("_q"))
    iqr = F.col("_q")[1] - F.col("_q")[0]
    fences = q.select(*keys, (F.col("_q")[0] - 1.5 * iqr).alias("_lo"), (F.col("_q")[1] + 1.5 * iqr).alias("_hi"))
    j = counts.join(fences, list(keys), "inner")
    side = F.when(v < F.col("_lo"), F.lit("low")).when(v > F.col("_hi"), F.lit("high"))
    return (j.withColumn("side", side).where(F.col("side").isNotNull())
            .select(*keys, value, "side", c.cast("bigint").alias("rows")))


def linear_fit(points: DataFrame, x: str, y: str, keys: Sequence[str] = ()) -> DataFrame:
    """Ordinary least squares of y on x per group, with n, min and max of x.

    slope and intercept are NULL with 2 points or fewer, or when x is constant.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    grouped = points.groupBy(*keys) if keys else points.groupBy()
    fit = grouped.agg(
        F.regr_slope(ys, xs).alias("_slope"),
        F.regr_intercept(ys, xs).alias("_intercept"),
        F.regr_count(ys, xs).alias("n_points"),
        F.var_pop(xs).alias("_varx"),
        F.min(xs).alias("min_x"),
        F.max(xs).alias("max_x"),
    )
    ok = (F.col("n_points") > 2) & (F.col("_varx") > 0)
    return fit.select(
        *keys,
        F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_intercept")).alias("intercept"),
        F.col("n_points").cast("bigint").alias("n_points"),
        "min_x", "max_x",
    )


def trend_line(fit: DataFrame, points: int = 50, keys: Sequence[str] = ()) -> DataFrame:
    """Sample each fitted line at `points` evenly spaced x from min_x to max_x
    inclusive (the last point is max_x exactly); no rows where the fit is NULL."""
    last = points - 1
    sampled = (
        fit.where(F.col("slope").isNotNull())
        .select(*keys, "slope", "intercept", "min_x", "max_x",
                F.explode(F.sequence(F.lit(0), F.lit(last))).alias("point"))
    )
    step = (F.col("max_x") - F.col("min_x")) / F.lit(float(last))
    x = F.when(F.col("point") == last, F.col("max_x")).otherwise(F.col("min_x") + F.col("point") * step)
    return sampled.select(
        *keys, F.col("point").cast("int").alias("point"), x.alias("x"),
        (F.col("intercept") + F.col("slope") * x).alias("y"),
    )


def kernel_density(counts: DataFrame, keys: Sequence[str], value: str, points: int = 50,
                   count_name: str = "cnt") -> DataFrame:
    """Gaussian kernel density per group, from value counts.

    Bandwidth h = 1.059 * min(s, IQR/1.349) * n^(-1/5) (Silverman's rule; s alone
    when the IQR is 0), evaluated at `points` evenly spaced x from min - 2h to
    max + 2h inclusive.  Groups with n < 2 or s = 0 get no rows.  The work per
    group is (distinct values x points), independent of the number of rows.
    """
    stats = box_stats(counts, keys, value, count_name)
    iqr = F.col("q3") - F.col("q1")
    spread = F.when(iqr > 0, F.least(F.col("sd"), iqr / 1.349)).otherwise(F.col("sd"))
    bw = (
        stats.where((F.col("n") >= 2) & (F.col("sd") > 0))
        .select(*keys, "n", "min_value", "max_value",
                (1.059 * spread * F.pow(F.col("n").cast("double"), -0.2)).alias("bandwidth"))
    )
    last = points - 1
    lo = F.col("min_value") - 2 * F.col("bandwidth")
    hi = F.col("max_value") + 2 * F.col("bandwidth")
    grid = bw.select(*keys, "n", "bandwidth", lo.alias("_lo"), hi.alias("_hi"),
                     F.explode(F.sequence(F.lit(0), F.lit(last))).alias("point"))
    grid = grid.withColumn(
        "x", F.when(F.col("point") == last, F.col("_hi"))
        .otherwise(F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(float(last))))
    z = (F.col("x") - F.col(value).cast("double")) / F.col("bandwidth")
    phi = F.exp(-0.5 * z * z) / F.lit((2 * 3.141592653589793) ** 0.5)
    dens = (
        grid.join(counts, list(keys), "inner")
        .groupBy(*keys, "point", "x", "n", "bandwidth")
        .agg(F.sum(F.col(count_name) * phi).alias("_s"))
    )
    return dens.select(
        *keys, F.col("point").cast("int").alias("point"), "x",
        (F.col("_s") / (F.col("n") * F.col("bandwidth"))).alias("density"), "bandwidth",
    )
