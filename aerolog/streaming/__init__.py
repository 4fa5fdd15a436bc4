"""Structured Streaming variants of the ingest, cleaning and overview jobs.

Each query keeps its state in a checkpoint folder; file sinks commit through
their own metadata logs, so a stop and restart from the same checkpoint
neither loses nor repeats a row.
"""
