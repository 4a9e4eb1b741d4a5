"""Cataloguing, joining and maintaining lake tables."""
