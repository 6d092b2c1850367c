"""The payment warehouse: staging, the fact table and their test report, built in full or incrementally."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wayledger.paths import SharedPath
from wayledger.payments.facts import FACTS, fct_payments
from wayledger.payments.resync import fact_changes
from wayledger.payments.staging import (
    LOOKBACK,
    merge_extract,
    staging_table,
    stg_payments,
)
from wayledger.quality import suites
from wayledger.reservations.history import stg_reservations
from wayledger.scratch import materialize
from wayledger.sources.tables import Table, publish_table, publish_view
from wayledger.sources.upsert import synchronize_table

_LOG = logging.getLogger(__name__)


class Warehouse:
    """Manages the tables under `folder`. Each model is also published as a view of the same name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.staging = staging_table(spark, f"{folder}/stg_payments")
        self.facts = Table(spark, f"{folder}/fct_payments", FACTS)
        # Stored inside the table directory so that a full refresh also clears the merged-extract markers.
        self._merged_extracts = self.staging.folder / "_extracts"

    def build_and_test(self, payments: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Rebuild everything from the raw tables and return the stored report of all tests."""
        self.refresh_staging(payments)
        return self._publish_tested(snapshots, suites.source_tests(payments, snapshots))

    def run_daily(
        self, payments: DataFrame, extracts: DataFrame, snapshots: DataFrame
    ) -> DataFrame:
        """Update staging incrementally, then rebuild, test and return the fact table."""
        self.update_staging(payments, extracts)
        self._publish_tested(snapshots)
        return self.facts.read()

    def record_runs(
        self,
        payments: DataFrame,
        extracts: DataFrame,
        snapshots: DataFrame,
        report_fn: Callable[[DataFrame], DataFrame],
        report_name: str,
    ) -> DataFrame:
        """Publish the facts after the initial build (run 0) and after each extract, storing a report per run.

        Stored reports are immutable. A missing report cannot be backfilled once a later extract has been merged.
        """
        self._ensure_staging(payments)
        history = materialize(stg_reservations(snapshots), "history")
        row_counts = _extract_sizes(extracts)
        last_merged = max(self._merged_extracts.child_names(), default="")
        report_paths = []
        for run_no, day in enumerate([None, *row_counts]):
            path = SharedPath(
                self.spark, f"{self.folder}/{report_name}/{day or 'first-build'}"
            )
            if not (path / "_SUCCESS").exists() and (day or "") >= last_merged:
                if day:
                    self._merge_once(extracts, day, row_counts[day], LOOKBACK)
                labels = lit(run_no).alias("run_no"), lit(day).cast("date").alias(
                    "extract_date"
                )
                publish_table(
                    report_fn(self.publish_facts(self.staging.rows(), history)).select(
                        *labels, "*"
                    ),
                    str(path),
                )
            if (path / "_SUCCESS").exists():
                report_paths.append(str(path))
        return self.spark.read.parquet(*report_paths)

    def resync(self, full_extract: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Synchronize staging and the fact table with a full source extract, and return the changed payments.

        Changes are appended to `resync_changes` before the facts are replaced, so an interrupted run cannot lose them.
        """
        synchronize_table(self.staging, stg_payments(full_extract))
        facts = materialize(
            fct_payments(self.staging.rows(), stg_reservations(snapshots)), "facts"
        )
        changes = materialize(fact_changes(self.facts.read(), facts), "changes")
        Table(
            self.spark, f"{self.folder}/resync_changes", changes.schema
        ).append_missing(changes, ["payment_key"])
        self.facts.replace(facts)
        publish_view(self.facts.read(), "fct_payments")
        return changes

    def refresh_staging(self, payments: DataFrame) -> None:
        self.staging.replace(stg_payments(payments))

    def update_staging(
        self, payments: DataFrame, extracts: DataFrame, lookback: timedelta = LOOKBACK
    ) -> None:
        """Build staging from `payments` unless it exists, then merge each new extract in date order."""
        self._ensure_staging(payments)
        for day, row_count in _extract_sizes(extracts).items():
            self._merge_once(extracts, day, row_count, lookback)

    def publish_facts(self, staged: DataFrame, history: DataFrame) -> DataFrame:
        self.facts.replace(fct_payments(staged, history))
        return publish_view(self.facts.read(), "fct_payments")

    def _ensure_staging(self, payments: DataFrame) -> None:
        if not self.staging.is_built():
            self.refresh_staging(payments)

    def _merge_once(
        self, extracts: DataFrame, day: str, row_count: int, lookback: timedelta
    ) -> None:
        marker = self._merged_extracts / day
        if not marker.exists():
            merge_extract(
                self.staging, extracts.filter(col("extract_date") == day), lookback
            )
            marker.write_text(str(row_count))
        elif (old_count := marker.read_text()) not in ("", str(row_count)):
            _LOG.warning(
                "The extract of %s was merged with %s rows but now has %s. Run a resync.",
                day,
                old_count,
                row_count,
            )

    def _publish_tested(
        self, snapshots: DataFrame, *other_reports: DataFrame
    ) -> DataFrame:
        staged = publish_view(self.staging.rows(), "stg_payments")
        history = materialize(
            publish_view(stg_reservations(snapshots), "stg_reservations"), "history"
        )
        facts = self.publish_facts(staged, history)
        report = suites.combine_reports(
            *other_reports,
            suites.staging_tests(staged, history),
            suites.fact_tests(facts),
        )
        return publish_table(report, f"{self.folder}/test_report")


def _extract_sizes(extracts: DataFrame) -> dict[str, int]:
    """Return the row count of each daily extract, in date order."""
    return dict(
        sorted(extracts.groupBy(col("extract_date").cast("string")).count().collect())
    )
