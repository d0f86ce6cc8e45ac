"""Delivery ingestion: audit and load landed files, and maintain current-state tables."""
