"""Where tables are read from and written to: files, the catalog and relational databases."""
