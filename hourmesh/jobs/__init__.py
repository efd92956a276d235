"""Scheduled jobs, each exposed as a command in `hourmesh.cli`."""
