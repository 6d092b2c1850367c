"""Audits for payments that the fact table records as designed but that need manual review."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, min_by, struct, when

from wayledger.functions.times import millis_between, shift_timestamp
from wayledger.operators.joins import join_earliest_after, lookup_join
from wayledger.operators.ordered import OrderedGroups, lag_scan
from wayledger.payments.facts import RETRY_WINDOW, is_succeeded, payment_key
from wayledger.scratch import materialize

# Maximum delay between an initiation and the provider's first callback.
CALLBACK_WINDOW = timedelta(hours=1)

_CHARGE_KEY = ["reservation_id", "amount_usd"]


def find_duplicate_charges(
    payments: DataFrame, max_delay: timedelta = RETRY_WINDOW
) -> DataFrame:
    """Find successful payments initiated up to `max_delay` after another with the same reservation and amount."""
    charges = payments.filter(is_succeeded() & (col("amount_usd") > 0)).select(
        "payment_key", *_CHARGE_KEY, "initiated_at"
    )
    charges = materialize(charges.dropna(), "charges")
    order = ["initiated_at", "payment_key"]
    with_previous = OrderedGroups(charges, _CHARGE_KEY, order).annotate(
        charges, earlier=lag_scan(struct(*order))
    )
    return with_previous.filter(
        col("earlier.initiated_at") >= shift_timestamp("initiated_at", -max_delay)
    ).select(
        *charges.columns,
        col("earlier.payment_key").alias("earlier_key"),
        millis_between("earlier.initiated_at", "initiated_at").alias("delay_ms"),
    )


def find_missed_backfills(
    staged: DataFrame, max_delay: timedelta = CALLBACK_WINDOW
) -> DataFrame:
    """Match each initiation that has no payment id to the payment it likely belongs to.

    The match is the first payment with the same reservation and amount that follows within `max_delay` and
    has no initiation of its own. If several initiations match one payment, only the latest keeps the match.
    The fact table counts a matched pair as two payments; an unmatched initiation was abandoned.
    """
    payments = staged.groupBy(payment_key()).agg(
        F.min("created_at").alias("initiated_at"),
        min_by(struct(*_CHARGE_KEY), struct("created_at", "payment_event_id")).alias(
            "charge"
        ),
        (count_if(col("action") == "initiation") > 0).alias("has_initiation"),
        (count("payment_id") > 0).alias("has_id"),
    )
    incomplete = materialize(
        payments.filter(col("has_initiation") != col("has_id")), "halves"
    )
    initiations = incomplete.filter("has_initiation").select(
        "payment_key", "charge", "initiated_at"
    )
    callbacks = incomplete.filter(
        col("has_id") & isnotnull("charge.reservation_id")
    ).select(
        "charge",
        col("initiated_at").alias("answered_at"),
        col("payment_key").alias("answer_key"),
    )
    matched = join_earliest_after(
        initiations, callbacks, "charge", "initiated_at", "answered_at", inclusive=True
    )
    candidate_key = when(
        col("answered_at") <= shift_timestamp("initiated_at", max_delay),
        col("answer_key"),
    )
    pairs = materialize(
        matched.select(
            "payment_key", "charge.*", "initiated_at", candidate_key.alias("claimed")
        ),
        "claims",
    )
    nearest = pairs.groupBy("claimed").agg(
        F.max(struct("initiated_at", "payment_key")).alias("nearest")
    )
    matched_key = when(col("payment_key") == col("nearest.payment_key"), col("claimed"))
    return lookup_join(pairs, nearest, ["claimed"]).select(
        *pairs.columns[:-1], matched_key.alias("likely_payment_key")
    )
