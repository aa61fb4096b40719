"""Product sales analytics."""
