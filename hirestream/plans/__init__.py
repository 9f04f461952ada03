"""Whole jobs composed from operators: daily ingest, sweeps, checks and reports."""
