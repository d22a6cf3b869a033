"""Readers and writers for stored tables, CSV files and raw pages from the six job sites."""
