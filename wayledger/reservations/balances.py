"""The reservation fact model that payments join to, comparing booked amounts with paid and refunded amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from wayledger.functions.money import money_change, to_money
from wayledger.operators.latest import last_per_key
from wayledger.payments.facts import is_failed, is_succeeded
from wayledger.reservations.history import reservation_company, stg_reservations


def fct_reservations(snapshots: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per reservation in either input, with its latest snapshot values and payment totals.

    Without a snapshot, the booked amount and balance are null. Refunds are reported separately, not subtracted.
    """
    latest = last_per_key(snapshots, ["reservation_id"], ["snapshot_date"]).drop(
        "company_id"
    )
    reservations = latest.join(
        reservation_company(stg_reservations(snapshots)), "reservation_id", "left"
    )
    aggregations = {
        "payment_count": count("*"),
        "failed_payment_count": count_if(is_failed()),
        "paid_usd": _sum_amount_where(is_succeeded()),
        "refunded_usd": _sum_amount_where(col("final_status") == "refunded"),
    }
    by_reservation = payments.filter(isnotnull("reservation_id")).groupBy(
        "reservation_id"
    )
    payment_totals = by_reservation.agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    joined = reservations.join(payment_totals, "reservation_id", "full").select(
        "reservation_id",
        "company_id",
        col("snapshot_date").alias("last_seen_on"),
        col("status").alias("last_status"),
        to_money(col("amount_usd")).alias("booked_usd"),
        *(coalesce(name, lit(0)).alias(name) for name in aggregations),
    )
    return joined.withColumn(
        "balance_usd", money_change(col("paid_usd"), col("booked_usd"))
    )


def _sum_amount_where(condition: Column) -> Column:
    return F.sum(when(condition, col("amount_usd")))
