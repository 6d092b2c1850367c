"""Governed payment metrics, defined once here and shared by every report.

Revenue includes succeeded payments only. Refunded payments are excluded rather than subtracted, so a
refund restates the period in which the payment was initiated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    grouping,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from wayledger.functions.money import money_change
from wayledger.functions.times import GRAINS, period_start, explode_periods, utc_day
from wayledger.payments.facts import is_failed, is_succeeded
from wayledger.schemas import MONEY

# Row-level expression for each additive metric.
MEASURES = {
    "total_revenue": lambda: when(is_succeeded(), col("amount_usd")),
    "payment_count": lambda: lit(1),
    "failed_payment_count": lambda: when(is_failed(), 1),
}
COUNTS = ("payment_count", "failed_payment_count")
# Numerator and denominator. The average is revenue per attempt, not the mean amount.
RATIOS = {
    "avg_payment_value": ("total_revenue", "payment_count"),
    "failed_payment_rate": ("failed_payment_count", "payment_count"),
}
METRICS = (*MEASURES, *RATIOS)

CATEGORIES = (
    "company_id",
    "payment_policy",
    "payment_method",
    "final_status",
    "reservation_id",
)
# Maps each time dimension to the grain that `initiated_at` is truncated to.
PERIODS = {"initiated_date": "day", "week_start": "week", "month_start": "month"}
CUBE_DIMENSIONS = ("month_start", "company_id", "payment_policy", "payment_method")


def dimension(name: str) -> Column:
    if name in PERIODS:
        return period_start(utc_day("initiated_at"), PERIODS[name]).alias(name)
    if name in CATEGORIES:
        return col(name)
    raise ValueError(
        f"Unknown dimension {name!r}; choose from {', '.join([*CATEGORIES, *PERIODS])}"
    )


def period_dimension(grain: str) -> str:
    """Return the name of the time dimension for a day, week or month grain."""
    if grain not in GRAINS:
        raise ValueError(f"Unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    return next(name for name, period in PERIODS.items() if period == grain)


def measures(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the requested dimensions and all additive measures for each payment."""
    return payments.select(
        *map(dimension, by),
        *(build_expr().alias(name) for name, build_expr in MEASURES.items()),
    )


def metric(name: str) -> Column:
    """Return a metric's aggregate expression, which applies to `measures` output or its subtotals."""
    if name in RATIOS:
        numerator, denominator = RATIOS[name]
        return try_divide(metric(numerator).cast("double"), metric(denominator)).alias(
            name
        )
    if name in MEASURES:
        return (coalesce(F.sum(name), lit(0)) if name in COUNTS else F.sum(name)).alias(
            name
        )
    raise ValueError(f"Unknown metric {name!r}; choose from {', '.join(METRICS)}")


def query_metrics(
    payments: DataFrame,
    metrics: Sequence[str] = METRICS,
    by: Sequence[str] = (),
    where: Column | str | None = None,
) -> DataFrame:
    """Compute `metrics` per group. `where` applies before aggregation, so it filters both sides of a ratio."""
    aggregates = [metric(name) for name in metrics]
    filtered = payments if where is None else payments.filter(where)
    return measures(filtered, by).groupBy(*by).agg(*aggregates)


def metrics_by_dimension(
    payments: DataFrame, dimensions: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute all metrics grouped by each dimension separately, in a single pass."""
    dimension_structs = [
        struct(
            lit(name).alias("dimension"),
            col(name).cast("string").alias("dimension_value"),
        )
        for name in dimensions
    ]
    unpivoted = measures(payments, dimensions).select(
        inline(array(*dimension_structs)), *MEASURES
    )
    return unpivoted.groupBy("dimension", "dimension_value").agg(*map(metric, METRICS))


def metrics_by_time(payments: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Compute all metrics by day, week and month of initiation, in a single pass."""
    exploded = measures(payments, ["initiated_date"]).select(
        explode_periods(col("initiated_date"), grains), *MEASURES
    )
    return exploded.groupBy("grain", "period_start").agg(*map(metric, METRICS))


def metrics_cube(
    payments: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute all metrics for every subset of `dimensions`; `grouped_by` distinguishes subtotals from real nulls.

    Payments are pre-aggregated to the finest grain so that the cube does not replicate them per grouping set.
    """
    base_totals = query_metrics(payments, tuple(MEASURES), dimensions)
    grouping_set = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in dimensions)
    )
    label = when(grouping_set == "", "all").otherwise(grouping_set).alias("grouped_by")
    return (
        base_totals.cube(*dimensions)
        .agg(label, *map(metric, METRICS))
        .select("grouped_by", *dimensions, *METRICS)
    )


def restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare daily payment counts and revenue between two fact table versions. Missing totals default to 0."""
    totals = [
        query_metrics(
            payments, ["payment_count", "total_revenue"], by=["initiated_date"]
        ).toDF("initiated_date", f"payments_{suffix}", f"revenue_{suffix}")
        for suffix, payments in (("before", before), ("after", after))
    ]
    counts = [
        coalesce(F.max(c), lit(0)).alias(c)
        for c in ("payments_before", "payments_after")
    ]
    revenues = [
        coalesce(F.max(c), lit(0).cast(MONEY)).alias(c)
        for c in ("revenue_before", "revenue_after")
    ]
    daily = (
        totals[0]
        .unionByName(totals[1], allowMissingColumns=True)
        .groupBy("initiated_date")
        .agg(*counts, *revenues)
    )
    return daily.withColumn(
        "revenue_change", money_change(col("revenue_before"), col("revenue_after"))
    )
