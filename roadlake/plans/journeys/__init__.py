"""Journeys and their routes."""
