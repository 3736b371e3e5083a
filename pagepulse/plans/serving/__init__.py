"""Single and batch queries over the stored tables, for clients and operators."""
