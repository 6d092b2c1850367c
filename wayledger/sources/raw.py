"""The raw layer: a directory with one Parquet table, `<name>.parquet`, per upstream feed."""

from pyspark.sql import DataFrame, SparkSession

from wayledger import schemas
from wayledger.session import apply_defaults

RAW_SCHEMAS = {
    "bi_events": schemas.EVENTS,
    "event_feed": schemas.EVENT_FEED,
    "raw_payments": schemas.RAW_PAYMENTS,
    "raw_payment_updates": schemas.RAW_PAYMENT_UPDATES,
    "raw_payments_reextract": schemas.RAW_PAYMENTS,
    "raw_reservations": schemas.RAW_RESERVATIONS,
    "payment_csv_lines": schemas.CSV_LINES,
    "reservation_csv_lines": schemas.CSV_LINES,
    "app_users": schemas.USERS,
    "hotels": schemas.HOTELS,
    "allowed_transitions": schemas.ALLOWED_TRANSITIONS,
    "payload_registry": schemas.PAYLOAD_REGISTRY,
}


class RawLayer:
    """Entry point for every job. Applies session defaults and reads raw tables with their declared schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        apply_defaults(spark)
        self.spark = spark
        self.folder = base_dir

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )
