"""Fraud detection jobs for forged receipts and payers linked by shared wallets."""
