"""Reusable, skew-tolerant DataFrame operators that never require a hot key to fit in one task."""
