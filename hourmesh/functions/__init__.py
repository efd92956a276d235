"""Shared column expressions for value cleaning, local time, request costs and classification."""
