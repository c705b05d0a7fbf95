"""Publish and refresh the gap table, and serve dashboard data from it."""
