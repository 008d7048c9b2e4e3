"""Small models for the name and address checks. Each is trained on aggregates over all rows."""
