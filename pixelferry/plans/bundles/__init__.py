"""Queries over saved folders and tar bundles."""
