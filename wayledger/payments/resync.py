"""Reconciliation of the warehouse against a full source extract, to detect changes that daily upserts miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, struct, when

from wayledger.functions.money import money_change
from wayledger.functions.values import is_distinct_from
from wayledger.operators.joins import lookup_join
from wayledger.payments.facts import FACT_COLUMNS, payment_key


def find_source_deletes(staged: DataFrame, full_extract: DataFrame) -> DataFrame:
    """Find staged interactions with no exact id match in the extract, and flag fully deleted payments."""
    source_ids = full_extract.select(col("id").alias("payment_event_id")).distinct()
    remaining_counts = (
        staged.join(source_ids, "payment_event_id", "left_semi")
        .groupBy(payment_key())
        .count()
    )
    deleted = staged.join(source_ids, "payment_event_id", "left_anti").select(
        "*", payment_key()
    )
    detail_cols = (
        "reservation_id",
        "action",
        "status",
        "amount_usd",
        "created_at",
        "updated_at",
    )
    joined = lookup_join(deleted, remaining_counts, ["payment_key"])
    return joined.select(
        "payment_event_id",
        "payment_key",
        *detail_cols,
        isnull("count").alias("whole_payment_deleted"),
    )


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the payments added, removed or changed between two fact tables, with their revenue impact."""
    old = before.select("payment_key", struct(*FACT_COLUMNS).alias("before"))
    new = after.select("payment_key", struct(*FACT_COLUMNS).alias("after"))
    change_type = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .otherwise("changed")
    )
    differing_cols = (
        when(is_distinct_from(f"before.{name}", f"after.{name}"), name)
        for name in FACT_COLUMNS
    )
    return (
        old.join(new, "payment_key", "full")
        .filter(is_distinct_from("before", "after"))
        .select(
            "payment_key",
            change_type.alias("change_type"),
            when(change_type == "changed", concat_ws(",", *differing_cols)).alias(
                "differing_columns"
            ),
            col("before.final_status").alias("status_before"),
            col("after.final_status").alias("status_after"),
            money_change(_revenue(col("before")), _revenue(col("after"))).alias(
                "revenue_change"
            ),
        )
    )


def _revenue(payment: Column) -> Column:
    return coalesce(
        when(payment["final_status"] == "succeeded", payment["amount_usd"]), lit(0)
    )
