"""Data quality checks on the raw tables and audits of how the cleaning jobs handle invalid data."""
