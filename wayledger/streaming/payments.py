"""Streaming jobs that incrementally update the staging table and daily metrics from payment changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from wayledger.payments.facts import payment_key, aggregate_to_payments
from wayledger.payments.metrics import MEASURES, METRICS, measures, metric
from wayledger.payments.staging import staging_table, stg_payments, build_change_upsert
from wayledger.schemas import DATE, DOUBLE, LONG, MONEY, RAW_PAYMENTS, schema_of
from wayledger.scratch import materialize
from wayledger.sources.tables import Table
from wayledger.sources.upsert import Upsert
from wayledger.streaming.batch_log import BatchLog
from wayledger.streaming.job import StreamJob

_DAILY_TOTALS_SCHEMA = schema_of(
    initiated_date=DATE,
    total_revenue=MONEY,
    payment_count=LONG,
    failed_payment_count=LONG,
)
_DAILY_METRICS_SCHEMA = schema_of(
    _DAILY_TOTALS_SCHEMA, avg_payment_value=DOUBLE, failed_payment_rate=DOUBLE
)


class PaymentUpsertStream(StreamJob):
    """Upserts changes into the staging table, however late they arrive. A stale version never overwrites a newer one."""

    reads = RAW_PAYMENTS.names

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.staging = staging_table(spark, f"{folder}/stg_payments")

    def seed(self, payments: DataFrame) -> None:
        """Initialize the staging table from a full extract, unless it is already built."""
        if not self.staging.is_built():
            self.staging.replace(stg_payments(payments))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        build_change_upsert(self.staging, batch).apply()

    def result(self) -> DataFrame:
        return self.staging.rows()


class DailyMetricsStream(PaymentUpsertStream):
    """Maintains daily metrics alongside the staging table, restating past days after refunds and backfills.

    Each batch aggregates only the affected payments, before and after the upsert, and writes the daily
    deltas to a ledger. Metrics are summed from the ledger, so no batch re-aggregates the full table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # `revenue_amounts` counts non-null revenue amounts, to distinguish a zero total from a null one.
        ledger_schema = schema_of(_DAILY_TOTALS_SCHEMA, revenue_amounts=LONG)
        self.ledger = BatchLog(
            spark, f"{folder}/ledger", ledger_schema, ["initiated_date"]
        )
        self.metrics = Table(spark, f"{folder}/daily_metrics", _DAILY_METRICS_SCHEMA)

    def seed(self, payments: DataFrame) -> None:
        super().seed(payments)
        if self.ledger.last_batch_id() is None:
            self.ledger.write(
                -1,
                _aggregate_daily_totals(
                    _compute_payment_contributions(self.staging.rows())
                ),
            )
        self._publish()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        upsert = build_change_upsert(self.staging, batch)
        # Write the deltas once, before updating staging: a retry may find the changes already applied.
        if self.ledger.last_batch_id() != batch_id:
            self.ledger.write(batch_id, _compute_daily_deltas(upsert))
        upsert.apply()
        self._publish()

    def result(self) -> DataFrame:
        return self.metrics.read()

    def _publish(self) -> None:
        daily_totals = _aggregate_daily_totals(self.ledger.read()).filter(
            col("payment_count") > 0
        )
        daily_totals = daily_totals.withColumn(
            "total_revenue", when(col("revenue_amounts") > 0, col("total_revenue"))
        )
        self.metrics.replace(
            daily_totals.groupBy("initiated_date").agg(*map(metric, METRICS))
        )


def _compute_payment_contributions(staged_payments: DataFrame) -> DataFrame:
    payment_measures = measures(
        aggregate_to_payments(staged_payments), by=["initiated_date"]
    )
    return payment_measures.withColumn(
        "revenue_amounts", isnotnull("total_revenue").cast("int")
    )


def _aggregate_daily_totals(contributions: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in (*MEASURES, "revenue_amounts")]
    return contributions.groupBy("initiated_date").agg(*sum_exprs)


def _compute_daily_deltas(upsert: Upsert) -> DataFrame:
    """Return the upsert's net change to each day's totals. A backfilled row moves from one payment to another."""
    affected_keys = upsert.changes.select(payment_key()).union(
        upsert.changes.select("replaced.*").select(payment_key())
    )
    affected_rows = upsert.table.rows_matching(
        upsert.stored.select("*", payment_key()),
        affected_keys.distinct(),
        ["payment_key"],
    )
    previous_rows = materialize(affected_rows.drop("payment_key"), "touched")
    reversals = _compute_payment_contributions(previous_rows).withColumns(
        {c: -col(c) for c in (*MEASURES, "revenue_amounts")}
    )
    return _aggregate_daily_totals(
        _compute_payment_contributions(upsert.applied_to(previous_rows)).unionByName(
            reversals
        )
    )
