"""Report entry points: each reads its input tables from a folder and returns the report."""
