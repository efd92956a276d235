"""Reports over the fact tables, which hold one row per cell, hour and data type."""
