"""Batch and streaming Spark jobs for a registry of charities and their fundraising cases."""

__version__ = "0.1.0"
