"""Structured Streaming jobs over file sources.

Each `start_` function takes a streaming DataFrame and an output directory, which also stores the
query's checkpoint, so restarting with the same directory resumes the query. Each `stream_` job
processes all available files, stops, and returns the resulting table. Given a trigger `interval`
such as '1 minute', it runs until stopped.
"""
