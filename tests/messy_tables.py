"""A small raw layer with frequent key collisions, timestamp ties, and nulls wherever they are allowed.

All data, including the malformed lines and personal details, is synthetic.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import make_arrow_table
from wayledger.events.journeys import FUNNEL_STEPS
from wayledger.schemas import RAW_PAYMENTS, RAW_RESERVATIONS
from wayledger.sources.raw import RAW_SCHEMAS

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
IDS = ["hot", "hot", "hot", "a", "A", "b ", "", "7", "p10", "p9", "～", "\U0001f600"]
BOOKING_STATUSES = [
    "initialized",
    "requested",
    "requested",
    "approved",
    "completed",
    "cancelled",
    "pending",
]
PAYMENT_STATUSES = [
    "initiated",
    "processing",
    "processing",
    "failed",
    "failed",
    "succeeded",
    "refunded",
]
EVENT_NAMES = ["search_result_clicked", *FUNNEL_STEPS.values(), "booking_initialized"]
AMOUNTS = [
    0.0,
    -3.5,
    19.99,
    0.1 + 0.2,
    1.0000000005,
    *[120.0] * 8,
    120.01,
    1e30,
    float("nan"),
    float("-inf"),
]
MALFORMED_PAYLOADS = [
    "",
    "null",
    "[]",
    '"text"',
    '{"hotel_id":',
    '{"amount_usd":1} trailing',
    "{}{}",
    "1,2",
]
PAYLOAD_FIELD_VALUES = {
    "reservation_id": [*IDS, 7, None, ["hot"]],
    "hotel_id": [*IDS, 7, True],
    "search_id": ["s1", "s2", "hot", {"id": "s1"}],
    "amount_usd": [120.0, 119.995, "19.99", "n/a", 1e40, 0.0000000005, True, [1]],
    "Amount_Usd": [5],
    "total_usd": [250, "80.5", None],
    "payment_policy": ["pay_later", "pay_later", "pay_later", "pay_now", 7],
    "results_count": [3, 3.0, 3.5, "4", 2**63, -1],
    "check_in": ["2026-08-01", "2026-02-30", "2026-8-1", 20260801],
    "filters": [{"stars": 4}, {"stars": "5"}, {"Stars": 2}, [{"stars": 1}], None],
    "approval_required": [True, "false", "yes", 1],
    "sent_at": ["2026-08-01T10:00:00+02:00", "2026-08-01T10:00:00", "soon"],
    "Email": ["someone@example.invalid", None],
    "phone": [{"mobile": "000"}],
}
REGISTERED_FIELDS = [
    ("reservation_id", "string", True),
    ("amount_usd", "number", False),
    ("results_count", "integer", False),
    ("check_in", "date", True),
    ("filters", "object", False),
    ("filters.stars", "integer", True),
    ("approval_required", "boolean", False),
    ("sent_at", "timestamp", False),
    ("search_id", "array", False),
]
ALLOWED_TRANSITIONS_BY_TYPE = {
    "booking": "initialized>requested requested>approved requested>pending pending>completed approved>completed",
    "payment": "initiated>processing processing>failed failed>processing processing>succeeded",
}


def write_empty_tables(data_dir: Path) -> str:
    return _write(data_dir, {name: [] for name in RAW_SCHEMAS})


def write_messy_tables(data_dir: Path, seed: int = 1) -> str:
    gen = _RandomDataGenerator(seed)
    event_rows = [gen.event() for _ in range(900)] + [
        row for n in range(40) for row in gen.journey(f"k{n}")
    ]
    deliveries = {
        (row["event_id"], row["received_at"], row["loaded_at"]): row
        for row in event_rows
    }
    tables = {
        "bi_events": gen.with_repeats(list(deliveries.values())),
        "event_feed": [
            (n, f"feed-{n % 2}.jsonl", gen.instant(), gen.feed_line())
            for n in range(150)
        ],
        "raw_payments": gen.with_repeats([gen.interaction() for _ in range(500)]),
        "raw_payment_updates": [
            gen.interaction() | {"extract_date": date(2026, 8, 1 + n % 3)}
            for n in range(150)
        ],
        "raw_reservations": gen.with_repeats(
            [gen.sighting([-52, -51, -9, -8, -6, -5, 0]) for _ in range(70)]
        ),
        "payment_csv_lines": gen.csv_lines(
            RAW_PAYMENTS.names, [gen.interaction() for _ in range(80)]
        ),
        "reservation_csv_lines": gen.csv_lines(
            RAW_RESERVATIONS.names, [gen.sighting([0, 1, 3]) for _ in range(80)]
        ),
        "app_users": [gen.user(user_id) for user_id in sorted(set(IDS))[1:]],
        "hotels": [("hot", "Hotel", "Zürich", 4), ("a", None, None, None)],
        "allowed_transitions": [
            (entity_type, *edge.split(">"))
            for entity_type, edges in ALLOWED_TRANSITIONS_BY_TYPE.items()
            for edge in edges.split()
        ],
        "payload_registry": [
            (name, 1, *field)
            for name in FUNNEL_STEPS.values()
            for field in REGISTERED_FIELDS
        ],
        "raw_payments_reextract": gen.with_repeats(
            [gen.interaction() for _ in range(500)]
        ),
    }
    return _write(data_dir, tables)


def _write(data_dir: Path, tables: dict[str, list]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(RAW_SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class _RandomDataGenerator(random.Random):
    def maybe(self, value: object, null_rate: float = 0.1) -> object:
        return None if self.random() < null_rate else value

    def any_of(self, *options: object) -> object:
        return self.maybe(self.choice(options))

    def key(self, cardinality: int) -> str:
        return (
            self.choice(IDS)
            if self.random() < 0.5
            else f"k{self.randrange(cardinality)}"
        )

    def with_repeats(self, rows: list) -> list:
        with_duplicates = rows + self.sample(rows, len(rows) // 10)
        return self.sample(with_duplicates, len(with_duplicates))

    def instant(self) -> datetime:
        """Return a random timestamp, using day and millisecond offsets chosen to hit time boundaries exactly."""
        days = self.choice([0, 1, 44, 45, 47, 48, 51])
        offset_ms = self.choice([0, 0, 0, 1, -1, 300_000, 21_600_000])
        return datetime(2026, 6, 9, 18, tzinfo=UTC) + timedelta(
            days=days, milliseconds=offset_ms
        )

    def payload(self) -> dict:
        names = self.sample(
            sorted(PAYLOAD_FIELD_VALUES), self.randrange(len(PAYLOAD_FIELD_VALUES))
        )
        return {name: self.choice(PAYLOAD_FIELD_VALUES[name]) for name in names}

    def event(self) -> dict:
        entity_type = self.choice(
            [
                "booking",
                "booking",
                "booking",
                "payment",
                "payment",
                "hotel",
                "user",
                "search",
            ]
        )
        statuses = PAYMENT_STATUSES if entity_type == "payment" else BOOKING_STATUSES
        return {
            "event_id": "copied" if self.random() < 0.1 else f"e{self.randrange(900)}",
            "event_domain": self.choice(["booking", "search"]),
            "event_name": self.choice(EVENT_NAMES),
            "entity_type": entity_type,
            "entity_id": self.key(150),
            "subject_user_id": self.any_of(*IDS),
            "correlation_id": self.maybe(self.key(60)),
            "actor_type": self.any_of("traveler", "system"),
            "previous_status": self.any_of(*statuses),
            "new_status": self.any_of(*statuses),
            "occurred_at": self.instant(),
            "received_at": self.maybe(self.instant()),
            "loaded_at": self.maybe(self.instant()),
            "sequence_number": self.any_of(1, 2, 3),
            "source_service": self.any_of("booking-svc", "approval-svc", ""),
            "environment": self.any_of(*["prod"] * 10, "PROD", "synthetic"),
            "schema_version": self.any_of(1, 1, 1, 2),
            "payload": (
                self.any_of(*MALFORMED_PAYLOADS)
                if self.random() < 0.15
                else json.dumps(self.payload())
            ),
        }

    def journey(self, key: str) -> list[dict]:
        """Return events that complete the funnel in order, which purely random events rarely do."""
        statuses = [None, "initialized", "approved", None]
        shared = {
            "entity_type": "booking",
            "entity_id": key,
            "correlation_id": f"flow {key}",
        }
        return [
            self.event()
            | shared
            | {
                "event_id": key + name,
                "event_name": name,
                "new_status": status,
                "occurred_at": ts,
            }
            for name, status, ts in zip(
                FUNNEL_STEPS.values(),
                statuses,
                sorted(self.instant() for _ in statuses),
            )
        ]

    def feed_line(self) -> str | None:
        record = self.event() | {"payload": self.payload(), "unknown": 1}
        if self.random() < 0.3:
            record[self.choice(sorted(record))] = self.any_of(
                1.5, "2026-13-01T00:00:00Z", 2**63, [], None
            )
        line = json.dumps(record, default=datetime.isoformat)
        return (
            self.any_of(line[:-1], f"{line},", f"[{line}]", "")
            if self.random() < 0.1
            else line
        )

    def interaction(self) -> dict:
        return {
            "id": "copied" if self.random() < 0.1 else f"t{self.randrange(400)}",
            "payment_id": self.maybe(self.key(600)),
            "reservation_id": self.any_of(
                *IDS, *IDS, *(f"k{n}" for n in range(0, 40, 3))
            ),
            "action": self.any_of("initiation", "callback", "resolution", "void"),
            "status": self.any_of(
                *PAYMENT_STATUSES,
                *["succeeded", "succeeded", "failed"] * 3,
                "pending",
                "Failed",
            ),
            "amount_usd": self.any_of(*AMOUNTS),
            "payment_method": self.any_of("wallet", 'card, "lodged"'),
            "payment_policy": self.any_of("pay_now", "pay_later"),
            "created_at": self.maybe(self.instant()),
            "updated_at": self.maybe(self.instant()),
        }

    def sighting(self, day_offsets: list[int]) -> dict:
        return {
            "reservation_id": self.choice(IDS) if self.random() < 0.7 else self.key(20),
            "status": self.maybe(
                self.choice(
                    ["pending", "approved", "completed", "cancelled", "Approved"]
                ),
                0.25,
            ),
            "company_id": self.any_of("acme", "zenith"),
            "traveler_id": self.any_of("a", "hot"),
            "amount_usd": self.any_of(*AMOUNTS),
            "snapshot_date": date(2026, 7, 31)
            + timedelta(days=self.choice(day_offsets)),
        }

    def user(self, user_id: str) -> tuple:
        pii_values = [self.any_of("", f"{user_id} Ünal") for _ in range(3)]
        return (
            user_id,
            self.any_of("acme", "zenith"),
            "traveler",
            *pii_values,
            self.maybe(self.instant(), 0.5),
        )

    def csv_lines(self, header: list[str], rows: list[dict]) -> list[tuple]:
        def format_field(value: object) -> str:
            text = (
                f"{value:%Y-%m-%d %H:%M:%S}"
                if isinstance(value, datetime)
                else str("" if value is None else value)
            )
            return '"' + text.replace('"', '""') + '"' if self.random() < 0.6 else text

        lines = [",".join(format_field(row[name]) for name in header) for row in rows]
        malformed = [
            self.any_of(line[:-3], f"{line},", f'"{line}', ",".join(header), "")
            for line in lines[:15]
        ]
        numbered_lines = enumerate(
            [",".join(header), *self.with_repeats(lines + malformed)]
        )
        return [
            (n, f"export {n % 2}+50%.csv", n // 2 + 1, line)
            for n, line in numbered_lines
        ]
