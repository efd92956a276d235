"""Input readers with explicit schemas."""
