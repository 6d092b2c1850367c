"""Status and action names used by the booking and payment systems."""

RESERVATION_STATUSES = (
    "pending",
    "approved",
    "completed",
    "pending_cancellation",
    "cancelled",
)
CLOSED_BOOKING_STATUSES = ("completed", "cancelled")

PAYMENT_STATUSES = ("pending", "processing", "succeeded", "failed", "refunded")
PAYMENT_ACTIONS = ("initiation", "callback", "resolution")

# Map early lifecycle statuses in the event log to their equivalent in the source tables.
BOOKING_SYNONYMS = {"initialized": "pending", "requested": "pending"}
PAYMENT_SYNONYMS = {"initiated": "pending"}
