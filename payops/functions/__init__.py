"""Column expressions for JSON documents, timestamps, reporting periods and measures."""
