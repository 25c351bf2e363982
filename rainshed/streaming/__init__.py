"""Structured Streaming jobs that incrementally update stored tables.

Every job accepts `every_seconds` and `files_per_batch`. By default, a job processes all available data,
stops, and returns its table; rerunning it with the same output folder resumes where it left off. If
`every_seconds` is set, the job runs continuously.
"""
