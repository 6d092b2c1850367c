"""Raw and derived input tables shared across jobs, exposed as lazy DataFrames."""

from datetime import date
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession

from wayledger.functions.times import is_within_days
from wayledger.payments.facts import enrich_with_company, aggregate_to_payments
from wayledger.payments.staging import stg_payments
from wayledger.payments.warehouse import Warehouse
from wayledger.reservations.history import stg_reservations
from wayledger.sources.csv_exports import RESERVATION_EXPORT
from wayledger.sources.event_feed import get_accepted_events, validate_lines
from wayledger.sources.event_log import EventLog
from wayledger.sources.raw import RawLayer


class LogSource(TypedDict, total=False):
    """Source options for event jobs: a stored log to read instead of the raw one, and a UTC date range."""

    log_dir: str | None
    first_day: date | None
    last_day: date | None


class FactSource(TypedDict, total=False):
    """Source option for payment jobs: a warehouse whose published facts are read instead of raw rows."""

    warehouse_dir: str | None


class LogAndFactSource(LogSource, FactSource, total=False):
    """Source options for jobs that read both the event log and payment facts."""


class Inputs(RawLayer):
    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        log_dir: str | None = None,
        first_day: date | None = None,
        last_day: date | None = None,
        warehouse_dir: str | None = None,
    ):
        super().__init__(spark, data_dir)
        self._log = EventLog(spark, log_dir) if log_dir else None
        self._days = first_day, last_day
        self._warehouse = Warehouse(spark, warehouse_dir) if warehouse_dir else None

    def log(self) -> DataFrame:
        """Return deliveries of events that occurred in the date range, with partition pruning for a stored log."""
        if self._log:
            self._log.table.require_built()
            return self._log.between(*self._days)
        return self.read("bi_events").filter(is_within_days("occurred_at", *self._days))

    def snapshots(self) -> DataFrame:
        return self.read("raw_reservations")

    def history(self) -> DataFrame:
        return stg_reservations(self.snapshots())

    def staged_payments(self) -> DataFrame:
        if self._warehouse:
            return self._warehouse.staging.require_built().rows()
        return stg_payments(self.read("raw_payments"))

    def payments(self) -> DataFrame:
        """Return payment facts. The company and prior-failure columns require a join and may be absent."""
        if self._warehouse:
            return self._warehouse.facts.require_built().read()
        return aggregate_to_payments(self.staged_payments())

    def payments_with_company(self) -> DataFrame:
        return (
            self.payments()
            if self._warehouse
            else enrich_with_company(self.payments(), self.history())
        )

    def landed_events(self) -> DataFrame:
        """Return the valid records from the event feed. Parsing runs eagerly."""
        return get_accepted_events(validate_lines(self.read("event_feed")))

    def exported_snapshots(self) -> DataFrame:
        """Return the valid records from the reservation exports. Parsing runs eagerly."""
        return RESERVATION_EXPORT.loaded_rows(
            RESERVATION_EXPORT.validate(self.read("reservation_csv_lines"))
        )
