"""Export and summarise per-variable analysis files, and build the analysis table."""
