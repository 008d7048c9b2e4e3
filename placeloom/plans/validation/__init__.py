"""Validation checks for corrupt dumps and vandalized names, and the manual review queue for their findings."""
