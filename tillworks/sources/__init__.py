"""Readers for the shop's tables and for CSV files in the landing zone."""
