"""Data quality checks that count and locate missing, suspect or inconsistent data."""
