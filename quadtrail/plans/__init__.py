"""End-to-end pipelines, from CSV exports to published CSV reports."""
