"""Abuse detection and remediation. An organisation's id is public but is its only credential."""
