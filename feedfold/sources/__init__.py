"""Readers that load tables, messages, stored objects, files and logs into DataFrames."""
