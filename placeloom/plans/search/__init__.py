"""Search service datasets derived from the store, with metrics for capacity planning and validation."""
