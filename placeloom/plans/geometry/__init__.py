"""Geometry measurements, spatial joins and export for the imported layers."""
