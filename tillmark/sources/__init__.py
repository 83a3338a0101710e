"""Readers and writers for input tables, CSV files, stored outputs and catalog tables."""
