"""sources of the vigil engine."""
