"""Reading source tables and reading or writing the capture store."""
