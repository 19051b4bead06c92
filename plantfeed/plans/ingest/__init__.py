"""Plan API requests, fetch feeds and write the responses to the raw zone."""
