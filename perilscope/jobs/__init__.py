"""Batch jobs that publish files and tables."""
