"""plans of the vigil engine."""
