"""functions of the vigil engine."""
