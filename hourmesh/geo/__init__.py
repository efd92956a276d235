"""Mesh generation and geospatial enrichment: boundaries, postal centroids and location labels."""
