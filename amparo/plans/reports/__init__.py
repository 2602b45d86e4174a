"""Reports on funding needs by organisation and location, and on service usage."""
