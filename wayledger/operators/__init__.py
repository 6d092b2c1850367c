"""Skew-tolerant DataFrame operators, independent of the booking and payment domains."""
