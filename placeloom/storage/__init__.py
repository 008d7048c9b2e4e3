"""Shared storage: scratch space, country-partitioned Parquet tables, small files and leases."""
