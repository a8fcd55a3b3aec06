"""End-to-end jobs: ingestion, upserts, the forecast job and stored style search."""
