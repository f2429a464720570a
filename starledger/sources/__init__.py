"""Reading and writing tables, and landing listing responses."""
