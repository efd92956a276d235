"""Store validation rules and data quality audits for the fact tables and the run log."""
