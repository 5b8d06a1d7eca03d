"""Ingestion of raw till data into cleaned tables."""
