"""Structured Streaming over the staging area: each new batch folder is read once, and
every micro-batch is merged into stored tables through ``foreachBatch``."""
