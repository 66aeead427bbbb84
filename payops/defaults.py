"""Default job parameters.

Jobs never read the system clock, so runs are reproducible.
"""

from datetime import date

RUN_DATE = date(2025, 9, 15)

# Date range for the summer study of clients, appeals and tickets.
STUDY_START = date(2025, 6, 1)
STUDY_MIDPOINT = date(2025, 7, 15)
STUDY_END = date(2025, 8, 31)

# The most common order history lookup: unregistered payers at the largest client.
HISTORY_PAYER = "guest"
HISTORY_CLIENT = "Amber Lanternworks"

# Cutoff dates between each model's training and prediction periods.
PAYIN_SCORING_START = date(2025, 8, 1)
APPEAL_SCORING_START = date(2025, 7, 1)
CHURN_DATE = date(2025, 8, 16)
FORECAST_START = date(2025, 9, 1)

# Payers with no orders on or after this date are erased from the stored copies.
ERASURE_CUTOFF = date(2025, 3, 15)
