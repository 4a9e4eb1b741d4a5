"""Stateful streaming jobs, run to the end of the retained log."""
