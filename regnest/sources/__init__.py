"""Readers of the landed tables: saved search pages and the paged search data source."""
