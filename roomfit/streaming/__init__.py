"""Structured Streaming jobs that keep results current as input files arrive.

Every job checkpoints its progress (and state) under a caller-given folder, so
a stopped job restarts where it left off: sources are replayable file folders
and every sink write is either an exactly-once file sink or an idempotent
overwrite keyed by the micro-batch.
"""
