"""Structured Streaming versions of the batch jobs.

Each function takes streaming DataFrames and an output location, and returns the started query.
The checkpoint is stored under the output location, so restarting with the same output resumes the
query. Results do not depend on micro-batch boundaries or on how late rows arrive.
"""
