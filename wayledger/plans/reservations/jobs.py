"""Reservation snapshot jobs: nightly capture, SCD2 merge, status reports and completeness audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.functions.times import utc_day
from wayledger.plans.inputs import Inputs
from wayledger.reservations import audits, history, nightly
from wayledger.scratch import materialize, output_folder


def snapshot_history_capture(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each nightly export to the snapshot table. A re-exported date overwrites only its own partition."""
    inputs = Inputs(spark, data_dir)
    table = nightly.snapshot_table(
        spark, f"{output_folder(spark, output_dir)}/reservation_snapshots"
    )
    if not table.is_built():
        table.replace(inputs.snapshots())
    for snapshot_date, snapshot_df in nightly.iter_snapshots(
        inputs.exported_snapshots()
    ):
        nightly.capture_snapshot(table, snapshot_date, snapshot_df)
    return table.rows()


def scd2_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each new snapshot into the SCD2 status history without reprocessing older snapshots."""
    inputs = Inputs(spark, data_dir)
    table = nightly.history_table(
        spark, f"{output_folder(spark, output_dir)}/reservation_history"
    )
    if not table.is_built():
        table.replace(inputs.history())
    max_snapshot_date = (
        inputs.snapshots().agg(F.max("snapshot_date").cast("string")).first()[0]
    )
    for snapshot_date, snapshot_df in nightly.iter_snapshots(
        inputs.exported_snapshots()
    ):
        if max_snapshot_date is None or snapshot_date > max_snapshot_date:
            nightly.merge_snapshot(table, snapshot_date, snapshot_df)
    nightly.require_one_current(table.read_for_update())
    return table.rows()


def snapshot_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status change between snapshots and the number of unobserved days that make its date uncertain."""
    return audits.snapshot_transitions(Inputs(spark, data_dir).snapshots())


def snapshot_days_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration and snapshot count of each reservation status interval."""
    return history.days_in_status(Inputs(spark, data_dir).snapshots())


def reservation_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the reservation status as of each payment's initiation date."""
    inputs = Inputs(spark, data_dir)
    df = inputs.payments().select(
        "payment_key", "reservation_id", utc_day("initiated_at").alias("initiated_date")
    )
    intervals_df = inputs.history().select("reservation_id", "valid_from", "new_status")
    return history.status_as_of(
        materialize(df, "payments"),
        materialize(intervals_df, "history"),
        "initiated_date",
    )


def reservation_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reservations by status for every calendar day, including status entries and exits."""
    inputs = Inputs(spark, data_dir)
    return history.daily_status_counts(inputs.history(), inputs.snapshots())


def cancellation_rate_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate and cancelled value by company and the month a reservation was first seen."""
    return history.cancellation_rates(Inputs(spark, data_dir).history())


def snapshot_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reservations present in one snapshot but missing from the next, and when they reappeared."""
    return audits.snapshot_exits(Inputs(spark, data_dir).snapshots())


def snapshot_exit_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify reservations dropped from snapshots as completed or cancelled, using their last snapshot or the log."""
    inputs = Inputs(spark, data_dir)
    return audits.exit_reasons(inputs.snapshots(), inputs.log())


def snapshot_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing snapshot dates and count the transitions whose dates may have shifted as a result."""
    return audits.snapshot_missing_days(Inputs(spark, data_dir).snapshots())


def snapshot_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged booking transitions that nightly snapshots missed, such as intraday changes and reversals."""
    inputs = Inputs(spark, data_dir)
    return audits.find_unobserved_transitions(inputs.log(), inputs.snapshots())


def snapshot_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes to a reservation's company, traveler or amount, which the status history does not track."""
    return audits.attribute_drift(Inputs(spark, data_dir).snapshots())
