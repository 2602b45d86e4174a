"""Registry import and export jobs for extracts, JSON, relational databases and catalog tables."""
