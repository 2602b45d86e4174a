"""Estimates from mergeable sketches, where exact results would require shuffling an entire log."""
