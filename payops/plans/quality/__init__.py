"""Data quality checks for source rows that the reports would drop or misinterpret."""
