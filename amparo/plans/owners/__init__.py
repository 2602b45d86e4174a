"""Owner-facing jobs: an organisation's login, incident list and report."""
