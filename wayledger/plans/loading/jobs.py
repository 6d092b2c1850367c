"""Ingestion and export jobs: CSV loads, event log maintenance and the raw-layer export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from wayledger.events.marts import EventMarts
from wayledger.events.reconcile import repair_and_confirm
from wayledger.functions.times import utc_day
from wayledger.operators.joins import lookup_join
from wayledger.plans.defaults import SCAN_FIRST_DAY, SCAN_LAST_DAY
from wayledger.plans.reservations.jobs import snapshot_history_capture
from wayledger.reservations.nightly import snapshot_table
from wayledger.schemas import RAW_PAYMENTS
from wayledger.scratch import output_folder, scratch_folder
from wayledger.sources.compaction import compact_days
from wayledger.sources.csv_exports import (
    PAYMENT_EXPORT,
    REJECTED_LINES,
    RESERVATION_EXPORT,
)
from wayledger.sources.event_feed import FeedIngest
from wayledger.sources.event_log import (
    REJECTED_EVENTS_SCHEMA,
    EventLog,
    load_deliveries,
)
from wayledger.sources.export import export_raw_layer
from wayledger.sources.landing import read_lines, restore_files
from wayledger.sources.raw import RawLayer
from wayledger.sources.tables import Table


def payments_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load archived payment exports or a CSV directory into a typed table, quarantining invalid lines."""
    base_dir = output_folder(spark, output_dir)
    return PAYMENT_EXPORT.load(
        _csv_lines(RawLayer(spark, data_dir), "payment_csv_lines", csv_dir),
        target=Table(spark, f"{base_dir}/raw_payments", RAW_PAYMENTS),
        quarantine=Table(spark, f"{base_dir}/rejected_payment_lines", REJECTED_LINES),
    )


def reservations_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load archived snapshot exports or a CSV directory into a date-partitioned table, quarantining invalid lines."""
    base_dir = output_folder(spark, output_dir)
    return RESERVATION_EXPORT.load(
        _csv_lines(RawLayer(spark, data_dir), "reservation_csv_lines", csv_dir),
        target=snapshot_table(spark, f"{base_dir}/raw_reservations"),
        quarantine=Table(
            spark, f"{base_dir}/rejected_reservation_lines", REJECTED_LINES
        ),
    )


def event_log_create(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the event log from raw deliveries and count stored and rejected rows by date, domain and name."""
    base_dir = output_folder(spark, output_dir)
    log = EventLog(spark, base_dir)
    quarantine = Table(spark, f"{base_dir}/rejected_events", REJECTED_EVENTS_SCHEMA)
    load_deliveries(RawLayer(spark, data_dir).read("bi_events"), log, quarantine)

    rejected_df = quarantine.read().withColumn("event_date", utc_day("occurred_at"))
    is_stored = isnull("reason")
    return (
        log.read_all()
        .unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("event_date", "event_domain", "event_name")
        .agg(
            count_if(is_stored).alias("stored_rows"),
            count_distinct(when(is_stored, col("event_id"))).alias("stored_events"),
            count("reason").alias("rejected_rows"),
        )
    )


def event_log_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid JSON feed lines to the log, quarantine the rest, and return each line's validation result."""
    raw = RawLayer(spark, data_dir)
    lines_df = _ingest_feed(raw, output_folder(spark, output_dir)).stored_lines()
    existing_ids_df = (
        raw.read("bi_events")
        .join(lines_df, "event_id", "left_semi")
        .select("event_id")
        .distinct()
    )
    flagged_df = lookup_join(
        lines_df, existing_ids_df.withColumn("is_resent", lit(True)), ["event_id"]
    )
    return flagged_df.select(
        "line_id",
        "verdict",
        "event_id",
        "event_name",
        "entity_id",
        "occurred_at",
        "received_at",
        "sequence_number",
        "event_date",
        when(isnotnull("event_id"), isnotnull("is_resent")).alias("already_logged"),
    )


def event_log_daily_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily pipeline: ingest the feed, capture new snapshots, then repair and verify bookings in the log."""
    raw = RawLayer(spark, data_dir)
    base_dir = output_folder(spark, output_dir)
    feed = FeedIngest(spark, base_dir)
    quarantine = Table(spark, f"{base_dir}/rejected_events", REJECTED_EVENTS_SCHEMA)
    # The quarantine table is written last, so it doubles as a completion marker for the log's initial load.
    if not quarantine.is_built():
        load_deliveries(raw.read("bi_events"), feed.log, quarantine)
    feed.ingest(raw.read("event_feed"))
    snapshots_df = snapshot_history_capture(spark, data_dir, base_dir)
    return repair_and_confirm(feed.log, snapshots_df, f"{base_dir}/booking_mismatches")


def event_marts_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Ingest the feed and recompute the affected daily and weekly aggregates, or backfill a date range."""
    raw = RawLayer(spark, data_dir)
    base_dir = output_folder(spark, output_dir)
    feed = FeedIngest(spark, base_dir)
    feed.log.start_from(raw.read("bi_events"))
    marts = EventMarts(
        feed.log, raw.read("payload_registry"), f"{base_dir}/event_marts"
    )
    if not marts.table.is_built():
        marts.rebuild()
    if first_day or last_day:
        marts.refresh(feed.log.table.days_between(first_day, last_day))
    else:
        marts.refresh(feed.ingest(raw.read("event_feed")))
    return marts.table.read()


def event_log_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the feed, then compact the small files that late-arriving events left in the log's date partitions."""
    return compact_days(
        _ingest_feed(
            RawLayer(spark, data_dir), output_folder(spark, output_dir)
        ).log.table
    )


def event_range_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = SCAN_FIRST_DAY,
    last_day: date = SCAN_LAST_DAY,
) -> DataFrame:
    """Read a date range from the stored log, pruning all other partitions."""
    log = EventLog(spark, output_folder(spark, output_dir))
    log.start_from(RawLayer(spark, data_dir).read("bi_events"))
    return log.scan(first_day, last_day)


def raw_layer_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Export events, payments and snapshots to date-partitioned Parquet, and verify each partition's row count."""
    export_dir = f"{output_folder(spark, output_dir)}/export"
    return export_raw_layer(RawLayer(spark, data_dir), export_dir, first_day, last_day)


def _csv_lines(raw: RawLayer, archive_table: str, csv_dir: str | None) -> DataFrame:
    if csv_dir:
        return read_lines(raw.spark, csv_dir)
    return restore_files(raw.read(archive_table), scratch_folder(raw.spark, "files"))


def _ingest_feed(raw: RawLayer, base_dir: str) -> FeedIngest:
    feed = FeedIngest(raw.spark, base_dir)
    feed.log.start_from(raw.read("bi_events"))
    feed.ingest(raw.read("event_feed"))
    return feed
