"""Health checks for the broker's log."""
