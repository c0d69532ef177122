"""Column expressions. All of them are native: none starts a Python worker."""
