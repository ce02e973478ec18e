"""DataFrame operators: ingest, star building, numbering, analytics, quality and reporting."""
