"""Batch jobs grouped by domain. The SQL that defines each job's result is stored alongside it."""
