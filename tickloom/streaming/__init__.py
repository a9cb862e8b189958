"""Structured Streaming jobs over the live tick topic.

Each job takes a stream of messages, a store and a `StreamRun`, and returns the started query. Every micro-batch
is written as a named load, so replaying a batch after a restart creates no duplicates.
"""
