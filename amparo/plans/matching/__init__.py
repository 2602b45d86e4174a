"""Entity resolution and duplicate detection for organisations and incidents."""
