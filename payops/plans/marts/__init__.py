"""Nightly data marts for active payers and payer dashboard metrics."""
