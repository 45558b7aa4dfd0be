"""Individual audit and cleaning steps that can be run standalone to explore a data directory."""
