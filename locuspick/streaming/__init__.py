"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder and writes through an
idempotent sink, so a restart after a stop replays at most the last
micro-batch and changes nothing it had already written.
"""
