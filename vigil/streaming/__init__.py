"""streaming of the vigil engine."""
