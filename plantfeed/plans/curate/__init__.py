"""Build the curated tables and keep them consistent after late-arriving data or failed runs."""
