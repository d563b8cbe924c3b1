"""Data quality checks for raw data and audits of the rows rejected during cleaning."""
