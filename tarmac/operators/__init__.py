"""Reusable relational steps: grouped statistics, top-k, dimension joins, quality checks."""
