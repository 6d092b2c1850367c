"""Builders for small test tables, with defaults so that each test specifies only the relevant values."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayledger import schemas

# The day before daylight saving time starts in the test session's time zone.
START = datetime(2026, 3, 7, tzinfo=UTC)


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def day(offset: int) -> date:
    return at(days=offset).date()


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns) -> list:
    """Collect the rows in order as tuples, or as scalars if there is only one column."""
    table = (df.select(*columns) if columns else df).toArrow()
    column_values = [
        [_to_utc(value) for value in column.to_pylist()] for column in table.columns
    ]
    return column_values[0] if len(column_values) == 1 else list(zip(*column_values))


def collect_multiset(df: DataFrame, *columns) -> Counter:
    return Counter(values(df, *columns))


def collect_by_key(df: DataFrame, key: str, *columns) -> dict:
    rows = values(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def list_data_files(table_dir: str) -> set[str]:
    return {
        str(path.relative_to(table_dir))
        for path in Path(table_dir).glob("*=*/*.parquet")
    }


def event(event_id: str, transition: str | None = None, **fields) -> dict:
    """Build a production booking event. `transition` has the form "previous>new", or ">new" for a creation."""
    previous_status, _, new_status = (transition or "").partition(">")
    occurred_at = fields.get("occurred_at") or START
    return {
        "event_id": event_id,
        "event_domain": "booking",
        "event_name": f"booking_{new_status or 'viewed'}",
        "entity_type": "booking",
        "entity_id": "trip",
        "previous_status": previous_status or None,
        "new_status": new_status or None,
        "occurred_at": occurred_at,
        "received_at": occurred_at + timedelta(seconds=1),
        "loaded_at": occurred_at + timedelta(minutes=15),
        "source_service": "booking-svc",
        "environment": "prod",
        "schema_version": 1,
    } | fields


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.EVENTS, rows)


def interaction(row_id: str, **fields) -> dict:
    """Build a raw payment row that defaults to a payment that succeeded in a single interaction."""
    created_at = fields.get("created_at", START)
    return {
        "id": row_id,
        "payment_id": row_id,
        "reservation_id": "trip",
        "action": "resolution",
        "status": "succeeded",
        "amount_usd": 100.0,
        "payment_method": "wallet",
        "payment_policy": "pay_now",
        "created_at": created_at,
        "updated_at": created_at,
    } | fields


def make_raw_payments_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.RAW_PAYMENTS, rows)


def sighting(day_offset: int, status: str | None, **fields) -> dict:
    return {
        "reservation_id": "trip",
        "status": status,
        "company_id": "acme",
        "traveler_id": "traveler",
        "amount_usd": 100.0,
        "snapshot_date": day(day_offset),
    } | fields


def make_raw_reservations_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.RAW_RESERVATIONS, rows)


def _to_utc(value: object) -> object:
    return value.astimezone(UTC) if isinstance(value, datetime) else value
