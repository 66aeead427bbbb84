"""Payer behaviour analytics: payment attempts, cash flow and payer value."""
