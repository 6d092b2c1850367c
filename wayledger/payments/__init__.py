"""Staging, the payment fact table and metrics, built from payment-provider interactions."""
