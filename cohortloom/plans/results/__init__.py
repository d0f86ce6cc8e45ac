"""Row-level data requests, typed results and trajectories."""
