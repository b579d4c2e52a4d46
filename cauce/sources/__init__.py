"""Readers and writers: staged extracts, Avro staging batches and their last-write log,
JDBC extraction, CSV seed files and the stored layer tables."""
