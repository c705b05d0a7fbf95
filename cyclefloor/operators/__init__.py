"""Reusable DataFrame transformations. Callers handle reading inputs and writing outputs."""
