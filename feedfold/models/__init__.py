"""Predictions and suggestions learned from the worker logs and the stored files."""
