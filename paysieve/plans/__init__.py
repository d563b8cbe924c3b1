"""The five jobs from CSV ingestion to reports, run individually or as one resumable pipeline."""
