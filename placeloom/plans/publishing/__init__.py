"""Country dumps, the live store they are merged into, and the extract-to-store pipeline."""
