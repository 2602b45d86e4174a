"""Batch processing of registrations, incident creates and deletes, with sequential semantics."""
