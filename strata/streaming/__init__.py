"""Structured Streaming jobs: incremental ingest and landing with checkpoints.

Every job runs with a checkpoint folder; restarting with the same folder
continues where the last complete micro-batch ended.  A stream target and
its checkpoint belong together: reset both or neither.
"""
