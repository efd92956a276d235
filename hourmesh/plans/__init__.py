"""Fetch planning and scheduling: windows, chunks, request batches and quotas."""
