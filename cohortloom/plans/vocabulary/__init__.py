"""Tools for building and validating term lists."""
