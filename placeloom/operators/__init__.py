"""Distributed DataFrame transformations. These are geometry-aware but contain no address-specific logic."""
