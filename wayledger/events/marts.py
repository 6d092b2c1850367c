"""Daily and weekly event log metrics, stored so that only periods with new events need recomputing."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, size, struct, when

from wayledger.events.deliveries import (
    DELIVERY_ORDER,
    has_event_name,
    get_payload_field,
    with_parsed_payload,
)
from wayledger.events.journeys import FUNNEL_STEPS, funnel_count_aggs, step_time_aggs
from wayledger.events.monitoring import LATENESS_THRESHOLD, receipt_lag
from wayledger.events.payloads import with_contract_violations
from wayledger.functions import json_values as js
from wayledger.functions.times import to_millis, explode_periods
from wayledger.schemas import BOOLEAN, DATE, LONG, MONEY, STRING, schema_of
from wayledger.sources.event_log import EventLog
from wayledger.sources.tables import Table

PERIOD_METRICS_SCHEMA = schema_of(
    grain=STRING,
    period_start=DATE,
    **dict.fromkeys(
        ("deliveries", "event_count", "late_events", "bad_payload_events"), LONG
    ),
    charged_usd=MONEY,
    **dict.fromkeys(("searched", "booked", "approved", "paid"), LONG),
    was_refreshed=BOOLEAN,
)

_PERIOD_KEY = ("grain", "period_start")


def compute_period_metrics(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute metrics independently for each day and week of a stored log's `deliveries`.

    Replays are deduplicated only within a period, so each period can be recomputed on its own. `was_refreshed` marks
    periods that contain an event from the feed. Payloads are reduced to a flag and an amount before any shuffle.
    """
    is_production = col("environment") == "prod"
    validated = with_contract_violations(deliveries, registry)
    parsed = with_parsed_payload(
        validated,
        only=is_production & has_event_name("payment_charged"),
        for_amounts=True,
    )
    facts = struct(
        *DELIVERY_ORDER,
        (receipt_lag() > to_millis(LATENESS_THRESHOLD)).alias("is_late"),
        (size("problems") > 0).alias("is_bad"),
        js.as_money(get_payload_field("amount_usd")).alias("charged_usd"),
    )
    funnel_step = when(
        is_production,
        struct(*DELIVERY_ORDER, "correlation_id", "event_name", "occurred_at"),
    )
    projected = parsed.select(
        "event_date",
        "event_id",
        "line_id",
        facts.alias("facts"),
        funnel_step.alias("step"),
    )

    events = projected.select(
        "*", explode_periods(col("event_date"), ("day", "week"))
    ).groupBy(*_PERIOD_KEY, "event_id")
    events = events.agg(
        count("*").alias("deliveries"),
        lit(1).alias("event_count"),
        when(F.min("facts")["is_late"], 1).otherwise(0).alias("late_events"),
        F.min("facts")["is_bad"].cast("int").alias("bad_payload_events"),
        F.min("facts")["charged_usd"].alias("charged_usd"),
        count("line_id").alias("feed_lines"),
        F.min("step").alias("step"),
    )
    sum_aggs = [
        F.sum(name).alias(name)
        for name in events.columns
        if name not in (*_PERIOD_KEY, "event_id", "step")
    ]
    journeys = (
        events.select("*", "step.*")
        .groupBy(*_PERIOD_KEY, "correlation_id")
        .agg(*sum_aggs, *step_time_aggs(FUNNEL_STEPS))
    )
    step_times = {
        name: when(isnotnull("correlation_id"), col(name)) for name in FUNNEL_STEPS
    }
    metrics = (
        journeys.withColumns(step_times)
        .groupBy(*_PERIOD_KEY)
        .agg(*sum_aggs, *funnel_count_aggs())
    )
    return metrics.withColumn("was_refreshed", col("feed_lines") > 0).select(
        PERIOD_METRICS_SCHEMA.names
    )


class EventMarts:
    """Store the `compute_period_metrics` output for `log` at `path`.

    The table has only one row per day or week, so every write is a full overwrite.
    """

    def __init__(self, log: EventLog, registry: DataFrame, path: str):
        self._log = log.table
        self._registry = registry
        self.table = Table(registry.sparkSession, path, PERIOD_METRICS_SCHEMA)

    def rebuild(self) -> None:
        self.table.replace(
            compute_period_metrics(self._log.read_for_update(), self._registry)
        )

    def refresh(self, days: Collection[str]) -> None:
        """Recompute the given days and their weeks, reading only the log partitions in those weeks."""
        week_starts = {_get_week_start(day) for day in days}
        days_to_read = [
            day
            for day in self._log.days_between(None, None)
            if _get_week_start(day) in week_starts
        ]
        is_affected = _is_in_periods("day", days) | _is_in_periods("week", week_starts)
        recomputed = compute_period_metrics(
            self._log.read_days(days_to_read), self._registry
        ).filter(is_affected)
        self.table.replace(
            self.table.read().filter(~is_affected).unionByName(recomputed)
        )


def _get_week_start(day: str) -> str:
    parsed = date.fromisoformat(day)
    return str(parsed - timedelta(parsed.weekday()))


def _is_in_periods(grain: str, period_starts: Collection[str]) -> Column:
    return (col("grain") == grain) & col("period_start").cast("string").isin(
        list(period_starts)
    )
