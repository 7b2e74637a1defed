"""Readers and writers for input tables, the API, the landing zone and the warehouse."""
