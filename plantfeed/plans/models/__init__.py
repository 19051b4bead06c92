"""Models trained on the telemetry."""
