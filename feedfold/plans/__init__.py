"""Batch jobs that combine sources, operators and sinks and publish the results."""
