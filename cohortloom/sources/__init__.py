"""Reading extracts, term lists and variable files; writing deliverables and stored tables."""
