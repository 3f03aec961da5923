"""Column expressions, and the numpy routines that run inside tasks."""
