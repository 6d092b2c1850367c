"""Risk models for payment failures, booking cancellations and bot traffic."""
