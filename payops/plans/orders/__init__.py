"""Order tables, order reports and change data capture (CDC) jobs."""
