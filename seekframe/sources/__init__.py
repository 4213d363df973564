"""Reading source tables and storing search tables."""
