"""Incident reports."""
