"""Jobs that ingest raw data into the cleaned tables."""
