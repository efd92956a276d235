"""Ingestion of raw responses and incoming loads into keyed fact rows."""
