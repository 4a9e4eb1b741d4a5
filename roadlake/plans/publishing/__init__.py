"""Queries that publish ticks, images and ingested rows."""
