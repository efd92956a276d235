"""Storage layer: versioned tables, the warehouse layout, the run log and databases."""
