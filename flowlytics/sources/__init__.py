"""Readers for landed tables, API response pages, CSV files and worksheets."""
