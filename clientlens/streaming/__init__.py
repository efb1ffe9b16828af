"""Structured Streaming jobs: enrichment of arriving customer files and
running yearly and peak spend over arriving sales.

Every sink write is keyed by the micro-batch id and replaces any earlier
attempt of the same batch, so a query restarted from its checkpoint neither
loses nor repeats rows.
"""
