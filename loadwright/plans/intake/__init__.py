"""Ingest incoming archives and deliveries into the staging folder."""
