"""Readers for stored tables, CSV files and landed API responses."""
