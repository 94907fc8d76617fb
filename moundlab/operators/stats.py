"""Statistics over profile tables and pitches: medians, box plots, scaling, trends, sketches.

Table-wide values (medians, minima, fitted lines) are computed by one global
aggregate and attached as scalar subqueries, so no row is moved to a single
partition and no join is needed to spread them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scalar(df: DataFrame, expr) -> "F.Column":
    """A one-row aggregate of ``df`` as a scalar subquery column."""
    return df.select(expr).scalar()


def median_labels(df: DataFrame, x: str, y: str, x_median: str, y_median: str) -> DataFrame:
    """Attach exact table-wide medians of ``x`` and ``y`` (nulls skipped) to every row."""
    return df.withColumns({x_median: scalar(df, F.median(x)), y_median: scalar(df, F.median(y))})


def quadrant(x: str, y: str, x_median: str, y_median: str, labels) -> "F.Column":
    """Quadrant label, ``high`` meaning at or above the median; null when either value is null.

    ``labels`` are for (both high, only y high, only x high, neither).
    """
    both, y_only, x_only, neither = labels
    xh = F.col(x) >= F.col(x_median)
    yh = F.col(y) >= F.col(y_median)
    return (
        F.when(F.col(x).isNull() | F.col(y).isNull(), F.lit(None).cast("string"))
        .when(xh & yh, both)
        .when(yh, y_only)
        .when(xh, x_only)
        .otherwise(neither)
    )


def minmax_scale(df: DataFrame, cols, suffix: str = "_norm") -> DataFrame:
    """``(x - min) / (max - min) * 100`` over all rows; null when flat or when ``x`` is null."""
    out = {}
    for c in cols:
        lo = scalar(df, F.min(c))
        hi = scalar(df, F.max(c))
        out[f"{c}{suffix}"] = F.when(hi != lo, (F.col(c) - lo) / (hi - lo) * F.lit(100.0))
    return df.withColumns(out)


def linear_trend(df: DataFrame, x: str, y: str) -> tuple:
    """Least-squares slope and intercept of ``y`` on ``x``, nulls filled with 0 for the fit.

    Returns scalar columns; both are null when the filled ``x`` has no spread.
    """
    xf, yf = F.coalesce(F.col(x), F.lit(0.0)), F.coalesce(F.col(y), F.lit(0.0))
    fit = df.agg(
        F.var_pop(xf).alias("vx"),
        F.covar_pop(xf, yf).alias("cxy"),
        F.avg(xf).alias("mx"),
        F.avg(yf).alias("my"),
    ).select(
        F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).alias("slope"),
        F.col("mx"),
        F.col("my"),
    ).select("slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"))
    return fit.select("slope").scalar(), fit.select("intercept").scalar()


def box_stats(df: DataFrame, keys, value: str) -> DataFrame:
    """Exact box-plot statistics of ``value`` per group of ``keys``.

    Values are first counted per (group, value), with partial aggregation, so
    the per-group work is bounded by distinct values rather than rows. Quartiles
    interpolate linearly between order statistics at ``p * (n - 1)``; whiskers
    are the most extreme values within 1.5 IQR of the quartiles. A group whose
    values are all null has ``n = 0`` and null statistics.
    """
    keys = list(keys)
    v = F.col(value)
    freq = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_w"))
    w = Window.partitionBy(*keys)
    qs = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_w")).over(w)
    with_q = freq.withColumn("_q", qs)
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    inside = v.between(lo, hi)
    n = F.coalesce(F.sum(F.when(v.isNotNull(), F.col("_w"))), F.lit(0)).cast("long")
    return with_q.groupBy(*keys).agg(
        n.alias("n"),
        F.first(q1, ignorenulls=True).alias("q1"),
        F.first(med, ignorenulls=True).alias("median"),
        F.first(q3, ignorenulls=True).alias("q3"),
        F.min(F.when(inside, v)).alias("whisker_low"),
        F.max(F.when(inside, v)).alias("whisker_high"),
        F.when(n > 0, F.coalesce(F.sum(F.when(v.isNotNull() & ~inside, F.col("_w"))), F.lit(0))).cast("long").alias("outliers"),
    )


def approx_quantiles(df: DataFrame, keys, value: str, quantiles, names, accuracy: int = 10000) -> DataFrame:
    """Per group, the exact count and Greenwald-Khanna estimates of the quantiles.

    The rank error is at most ``n / accuracy``; sketches merge across partitions,
    so groups of any size are summarised in bounded memory.
    """
    v = F.col(value)
    est = F.percentile_approx(v, list(quantiles), accuracy)
    agg = df.filter(v.isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), est.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def approx_distinct(df: DataFrame, key: str, value: str, rsd: float = 0.01, volume: str = "pa", estimate: str = "est") -> DataFrame:
    """Per ``key``, the exact row count and a HyperLogLog++ count of distinct ``value``.

    The estimate is capped by the row count, which bounds the true distinct count.
    """
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias(volume), F.approx_count_distinct(value, rsd).alias("_est"))
    return agg.select(key, volume, F.least(F.col("_est"), F.col(volume)).alias(estimate))
