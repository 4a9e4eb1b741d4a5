"""Individual ingestion and publishing steps, for inspecting how each transforms the data."""
