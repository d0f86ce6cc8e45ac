"""Subject-level jobs: rosters, addresses, follow-up and record linkage."""
