"""End-to-end jobs. Each takes DataFrames and an output location, and commits its output."""
