"""Structured Streaming jobs for publishing, name validation, address matching and progress counts.

Each job takes a streaming DataFrame and returns a writer with its sink and checkpoint set, so the
caller chooses the trigger. Every sink is idempotent: replaying a batch has no effect.
"""
