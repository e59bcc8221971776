"""Drop folder ingestion and data quality checks that catch input problems before they reach a report."""
