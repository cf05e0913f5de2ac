"""Read source tables and text files, and persist results."""
