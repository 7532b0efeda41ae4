"""Structured Streaming jobs that incrementally update tables as files and messages arrive.

Late data is never dropped. Writes are keyed by micro-batch ID and are idempotent: a batch replayed after a restart
overwrites its own output. Results do not depend on arrival order, batch size or restarts.
"""
