"""DataFrame-to-DataFrame operators: validation, dedup, curation, metrics, quality."""
