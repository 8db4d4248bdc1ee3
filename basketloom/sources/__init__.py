"""Readers for the input files and tables, and writers for reports and stored tables."""
