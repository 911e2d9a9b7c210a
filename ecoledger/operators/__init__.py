"""Reusable relational building blocks of the reporting jobs."""
