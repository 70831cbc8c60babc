"""End-to-end plans: dashboard, reports, search, ingestion, staff batches."""
