"""Structured Streaming jobs that incrementally process files as they land in a directory.

By default, a job processes the files added since its last run with the same ``out_dir`` and
returns its current result. With ``every="1 minute"``, it keeps running at that trigger interval.
"""
