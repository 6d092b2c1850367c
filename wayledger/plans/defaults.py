"""Default report dates. Jobs never read the system clock, so reruns are deterministic."""

from datetime import UTC, date, datetime

REPORT_AS_OF = datetime(2026, 8, 1, tzinfo=UTC)
# Train/test cutoff: examples known before this time are used for training, and later ones for testing.
MODEL_TEST_FROM = datetime(2026, 7, 1, tzinfo=UTC)
# A timestamp during an incident that delayed payment events by hours.
LATE_DELIVERY_INCIDENT = datetime(2026, 6, 9, 18, tzinfo=UTC)
SCAN_FIRST_DAY = date(2026, 7, 23)
SCAN_LAST_DAY = date(2026, 7, 25)
