"""File format readers and writers, and the ingestion jobs that load files into tables."""
