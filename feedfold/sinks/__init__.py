"""Append-only writers. Each write adds a new version without overwriting or deleting existing ones."""
