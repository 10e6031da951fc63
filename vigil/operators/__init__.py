"""operators of the vigil engine."""
