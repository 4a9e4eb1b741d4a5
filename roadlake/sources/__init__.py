"""Data sources and sinks: topics, lake tables, image objects and the catalog."""
