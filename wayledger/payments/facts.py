"""The payment fact table: provider interactions aggregated to one row per payment."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from wayledger.functions.times import shift_timestamp, time_bucket
from wayledger.operators.joins import lookup_join
from wayledger.reservations.history import reservation_company
from wayledger.schemas import BOOLEAN, MONEY, STRING, TIMESTAMP, schema_of

# A payment initiated up to this long after a failure (inclusive) counts as a retry.
RETRY_WINDOW = timedelta(hours=24)
PRIOR_FAILURE_FLAG = "had_failed_attempt_prior_24h"

FACTS = schema_of(
    payment_key=STRING,
    reservation_id=STRING,
    company_id=STRING,
    final_status=STRING,
    final_action=STRING,
    amount_usd=MONEY,
    payment_method=STRING,
    payment_policy=STRING,
    initiated_at=TIMESTAMP,
    resolved_at=TIMESTAMP,
    is_unresolved=BOOLEAN,
    **{PRIOR_FAILURE_FLAG: BOOLEAN},
)
FACT_COLUMNS = tuple(FACTS.names)


def is_failed() -> Column:
    return col("final_status") == "failed"


def is_succeeded() -> Column:
    return col("final_status") == "succeeded"


def payment_key() -> Column:
    """Return the provider's payment id, or a synthetic key per interaction if the id is null."""
    return coalesce("payment_id", concat(lit("unassigned_"), "payment_event_id")).alias(
        "payment_key"
    )


def aggregate_to_payments(staged: DataFrame) -> DataFrame:
    """Aggregate staged interactions to one row per payment, with the earliest creation time and latest state.

    A callback and a resolution can share an update time; the higher interaction id breaks the tie.
    """
    state = struct(
        col("updated_at").alias("resolved_at"),
        "payment_event_id",
        "reservation_id",
        col("status").alias("final_status"),
        col("action").alias("final_action"),
        "amount_usd",
        "payment_method",
        "payment_policy",
        isnull("payment_id").alias("is_unresolved"),
    )
    payments = staged.groupBy(payment_key()).agg(
        F.min("created_at").alias("initiated_at"), F.max(state).alias("last")
    )
    return payments.select("payment_key", "initiated_at", "last.*").drop(
        "payment_event_id"
    )


def enrich_with_company(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Add `company_id`, which is null if the reservation is not in any snapshot."""
    return lookup_join(payments, reservation_company(history), ["reservation_id"])


def add_prior_failure_flag(
    payments: DataFrame, lookback: timedelta = RETRY_WINDOW
) -> DataFrame:
    """Flag payments initiated up to `lookback` after another payment on the same reservation failed.

    Timestamps are bucketed into intervals of length `lookback`, so a payment's lookback window spans the
    start of its own bucket and the end of the previous one. Only the earliest failures in its own bucket
    and the latest in the previous one affect the flag. Two of each are kept, since one may be the payment
    itself. Each payment is therefore compared with at most four failures, regardless of key skew.
    """
    failure_bucket = time_bucket("resolved_at", lookback)
    failed_at = unix_micros("resolved_at")
    target_buckets = array(
        struct(
            failure_bucket.alias("bucket"),
            lit("own").alias("side"),
            failed_at.alias("preference"),
        ),
        struct(
            (failure_bucket + 1).alias("bucket"),
            lit("next").alias("side"),
            (-failed_at).alias("preference"),
        ),
    )
    can_self_match = col("resolved_at") < col("initiated_at")
    failure = struct(
        "resolved_at", when(can_self_match, col("payment_key")).alias("hidden_from")
    )
    rank_window = Window.partitionBy("reservation_id", "bucket", "side").orderBy(
        "preference"
    )
    candidate_failures = (
        payments.filter(is_failed() & isnotnull("resolved_at"))
        .select("reservation_id", failure.alias("failure"), inline(target_buckets))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= 2)
        .groupBy("reservation_id", "bucket")
        .agg(collect_list("failure").alias("failures"))
    )

    def is_prior_failure(candidate: Column) -> Column:
        is_recent = candidate["resolved_at"] >= shift_timestamp(
            "initiated_at", -lookback
        )
        is_self_match = candidate["hidden_from"].eqNullSafe(col("payment_key"))
        return (
            is_recent
            & (candidate["resolved_at"] < col("initiated_at"))
            & ~is_self_match
        )

    bucketed = payments.withColumn("bucket", time_bucket("initiated_at", lookback))
    has_prior_failure = coalesce(exists("failures", is_prior_failure), lit(False))
    return lookup_join(
        bucketed, candidate_failures, ["reservation_id", "bucket"]
    ).select(*payments.columns, has_prior_failure.alias(PRIOR_FAILURE_FLAG))


def fct_payments(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Build the fact table from staged payments and the reservation status history."""
    return enrich_with_company(
        add_prior_failure_flag(aggregate_to_payments(staged)), history
    ).select(*FACT_COLUMNS)
