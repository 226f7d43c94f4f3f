"""Data sources: input tables, provider requests and responses, and user configs."""
