"""Batch jobs that publish to topics and maintain lake tables."""
