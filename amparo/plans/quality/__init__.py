"""Data quality checks for constraints that the registry declares but mostly does not enforce."""
