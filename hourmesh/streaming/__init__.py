"""Structured Streaming jobs. None uses a watermark, as revisions can arrive arbitrarily late."""
