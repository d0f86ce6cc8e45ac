"""Data quality reports on the completeness, timeliness and plausibility of the extracts."""
