"""Jobs that ingest delivered order exports."""
