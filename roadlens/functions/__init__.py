"""Column expressions shared by operators and sources."""
