"""Point-in-time registry state and responses, reconstructed from the change log."""
