"""Reusable table operators, free of clinical names."""
