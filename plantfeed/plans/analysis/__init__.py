"""Analyses of power output, water, weather and radiation telemetry."""
