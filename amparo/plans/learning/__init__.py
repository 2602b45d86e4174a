"""Models trained on incident and traffic data and evaluated on holdout sets."""
