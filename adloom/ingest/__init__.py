"""Ingest API responses into the landing zone and load landed records into warehouse tables."""
