"""Reusable DataFrame transformations. None assumes that a subject's rows fit in a single task."""
