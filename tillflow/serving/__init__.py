"""Serving layer for the live dashboard."""
