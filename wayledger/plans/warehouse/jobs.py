"""Jobs that build the payment warehouse: staging, the status history and the fact table."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from wayledger.payments.metrics import METRICS, period_dimension, query_metrics
from wayledger.payments.resync import find_source_deletes
from wayledger.payments.staging import (
    LOOKBACK,
    summarize_required_lookback,
    missed_updates,
    staged_after_extracts,
    stg_payments,
)
from wayledger.payments.warehouse import Warehouse
from wayledger.reservations.balances import fct_reservations
from wayledger.reservations.history import stg_reservations
from wayledger.scratch import output_folder
from wayledger.sources.raw import RawLayer
from wayledger.sources.tables import publish_table, publish_view


def warehouse_build_and_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the initial load: build both staging models and the fact table, then report all 31 data tests."""
    raw = RawLayer(spark, data_dir)
    warehouse = Warehouse(spark, output_folder(spark, output_dir))
    return warehouse.build_and_test(
        raw.read("raw_payments"), raw.read("raw_reservations")
    )


def warehouse_incremental_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily load: merge new payment extracts into staging, then rebuild, test and return the fact table."""
    raw = RawLayer(spark, data_dir)
    warehouse = Warehouse(spark, output_folder(spark, output_dir))
    return warehouse.run_daily(
        raw.read("raw_payments"),
        raw.read("raw_payment_updates"),
        raw.read("raw_reservations"),
    )


def stg_payments_full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the staging table with the latest cleaned version of each payment-provider interaction."""
    raw = RawLayer(spark, data_dir)
    warehouse = Warehouse(spark, output_folder(spark, output_dir))
    warehouse.refresh_staging(raw.read("raw_payments"))
    return warehouse.staging.rows()


def stg_payments_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Upsert each new daily extract into the staging table, using a lookback window for late-arriving rows."""
    raw = RawLayer(spark, data_dir)
    warehouse = Warehouse(spark, output_folder(spark, output_dir))
    warehouse.update_staging(
        raw.read("raw_payments"), raw.read("raw_payment_updates"), lookback
    )
    return warehouse.staging.rows()


def stg_reservations_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the `stg_reservations` view, an SCD Type 2 status history derived from the nightly snapshots."""
    return publish_view(
        stg_reservations(RawLayer(spark, data_dir).read("raw_reservations")),
        "stg_reservations",
    )


def fct_payments_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table with each payment's final status, company and prior-failure flag."""
    raw = RawLayer(spark, data_dir)
    warehouse = Warehouse(spark, output_folder(spark, output_dir))
    return warehouse.publish_facts(
        stg_payments(raw.read("raw_payments")),
        stg_reservations(raw.read("raw_reservations")),
    )


def fct_reservations_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild `fct_reservations` from the published payments, with booked, paid, refunded and outstanding amounts."""
    warehouse = Warehouse(spark, output_folder(spark, output_dir))
    if not warehouse.facts.is_built():
        fct_payments_build(spark, data_dir, warehouse.folder)
    reservations = fct_reservations(
        RawLayer(spark, data_dir).read("raw_reservations"), warehouse.facts.read()
    )
    return publish_table(reservations, f"{warehouse.folder}/fct_reservations")


def warehouse_metrics_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metrics: Sequence[str] = METRICS,
    by: Sequence[str] = ("company_id",),
    grain: str = "month",
    where: str | None = None,
) -> DataFrame:
    """Query metrics from the published fact table after every daily run, and store each run's results."""
    raw = RawLayer(spark, data_dir)
    warehouse = Warehouse(spark, output_folder(spark, output_dir))
    request = {
        "metrics": list(metrics),
        "by": [period_dimension(grain), *by],
        "where": where,
    }
    table_name = (
        f"metrics_history/request-{sha256(repr(request).encode()).hexdigest()[:12]}"
    )
    sources = (
        raw.read("raw_payments"),
        raw.read("raw_payment_updates"),
        raw.read("raw_reservations"),
    )
    return warehouse.record_runs(
        *sources, partial(query_metrics, **request), table_name
    )


def source_delete_detection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return staged rows missing from a later full extract. These are hard deletes, which upserts cannot detect."""
    warehouse = Warehouse(spark, output_folder(spark, output_dir))
    if not warehouse.staging.is_built():
        stg_payments_incremental_merge(spark, data_dir, warehouse.folder)
    return find_source_deletes(
        warehouse.staging.rows(),
        RawLayer(spark, data_dir).read("raw_payments_reextract"),
    )


def warehouse_source_resync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resync staging and the fact table with a full extract, including deletes, and return the changed payments."""
    raw = RawLayer(spark, data_dir)
    warehouse = Warehouse(spark, output_folder(spark, output_dir))
    if not (warehouse.staging.is_built() and warehouse.facts.is_built()):
        warehouse_incremental_run(spark, data_dir, warehouse.folder)
    return warehouse.resync(
        raw.read("raw_payments_reextract"), raw.read("raw_reservations")
    )


def lookback_missed_updates(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the rows that daily merges with this lookback miss or leave stale, compared with a full refresh."""
    raw = RawLayer(spark, data_dir)
    payments = raw.read("raw_payments")
    extracts = raw.read("raw_payment_updates")
    full_refresh = stg_payments(payments.unionByName(extracts.drop("extract_date")))
    return missed_updates(
        staged_after_extracts(payments, extracts, lookback), full_refresh
    )


def lookback_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of extract rows that each lookback length would capture, to help size the window."""
    raw = RawLayer(spark, data_dir)
    return summarize_required_lookback(
        raw.read("raw_payments"), raw.read("raw_payment_updates")
    )
