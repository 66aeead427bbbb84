"""Streaming jobs that incrementally update stored tables.

Rows may arrive out of order or arbitrarily late and must not be dropped, so no watermark is set.
A run processes the available data and exits, or runs until stopped if ``every_seconds`` is set.
Restarting with the same ``output`` resumes processing without data loss or duplicates.
"""
