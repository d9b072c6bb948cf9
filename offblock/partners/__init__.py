"""Ingestion of partner CSV files, whose schemas vary by partner."""
