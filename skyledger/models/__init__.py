"""Models fitted to the observations."""
