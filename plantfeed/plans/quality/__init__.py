"""Data quality monitoring: missing, stale or malformed data, and feed failures."""
