"""Structured Streaming jobs. Each job resumes from its state directory after a shutdown or crash."""
