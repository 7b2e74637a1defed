"""Ingest, load and analyse advertising metrics on Spark."""

__version__ = "0.1.0"
