"""Batch jobs that incrementally load feed deliveries into tables without reprocessing history."""
