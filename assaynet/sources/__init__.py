"""Readers and writers: CSV files, the laboratory tables, saved models and keyed tables."""
