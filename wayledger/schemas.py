"""Explicit schemas for the raw inputs and stored tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(38, 9)
STRING = StringType()
TIMESTAMP = TimestampType()


def schema_of(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns`."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def subset(schema: StructType, *names: str) -> StructType:
    return StructType([schema[name] for name in names])


# One row per delivery: a typed envelope that all events share, and a JSON payload.
EVENTS = schema_of(
    event_id=STRING,
    event_domain=STRING,
    event_name=STRING,
    entity_type=STRING,
    entity_id=STRING,
    subject_user_id=STRING,
    correlation_id=STRING,
    actor_type=STRING,
    actor_id=STRING,
    previous_status=STRING,
    new_status=STRING,
    occurred_at=TIMESTAMP,
    received_at=TIMESTAMP,
    loaded_at=TIMESTAMP,
    sequence_number=LONG,
    source_service=STRING,
    environment=STRING,
    schema_version=LONG,
    payload=STRING,
)
REQUIRED_EVENT_COLUMNS = (
    "event_id",
    "event_domain",
    "event_name",
    "entity_type",
    "entity_id",
    "occurred_at",
)

EVENT_FEED = schema_of(
    line_id=LONG, file_name=STRING, landed_at=TIMESTAMP, raw_line=STRING
)
CSV_LINES = schema_of(line_id=LONG, file_name=STRING, line_no=LONG, raw_line=STRING)

# One row per interaction with the payment provider. The source updates these rows in place.
RAW_PAYMENTS = schema_of(
    id=STRING,
    payment_id=STRING,
    reservation_id=STRING,
    action=STRING,
    status=STRING,
    amount_usd=DOUBLE,
    payment_method=STRING,
    payment_policy=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)
RAW_PAYMENT_UPDATES = schema_of(RAW_PAYMENTS, extract_date=DATE)

STAGED_PAYMENTS = schema_of(
    payment_event_id=STRING,
    payment_id=STRING,
    reservation_id=STRING,
    action=STRING,
    status=STRING,
    amount_usd=MONEY,
    payment_method=STRING,
    payment_policy=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)

# Expected grain: one row per active reservation and snapshot date.
RAW_RESERVATIONS = schema_of(
    reservation_id=STRING,
    status=STRING,
    company_id=STRING,
    traveler_id=STRING,
    amount_usd=DOUBLE,
    snapshot_date=DATE,
)

STATUS_HISTORY = schema_of(
    reservation_id=STRING,
    previous_status=STRING,
    new_status=STRING,
    valid_from=DATE,
    valid_to=DATE,
    is_current=BOOLEAN,
    company_id=STRING,
    traveler_id=STRING,
    amount_usd=MONEY,
)

USERS = schema_of(
    user_id=STRING,
    company_id=STRING,
    user_role=STRING,
    full_name=STRING,
    email=STRING,
    phone=STRING,
    erasure_requested_at=TIMESTAMP,
)
HOTELS = schema_of(hotel_id=STRING, hotel_name=STRING, city=STRING, stars=INT)
ALLOWED_TRANSITIONS = schema_of(
    entity_type=STRING, previous_status=STRING, new_status=STRING
)
PAYLOAD_REGISTRY = schema_of(
    event_name=STRING,
    schema_version=LONG,
    field_path=STRING,
    field_type=STRING,
    is_required=BOOLEAN,
)
