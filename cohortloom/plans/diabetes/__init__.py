"""Rule-based type 2 diabetes status per subject and two-year period."""
