"""Queries over the hub catalog."""
