"""Descriptive epidemiology and treatment: prevalence, transitions, survival, episodes and response."""
