"""DataFrame-to-DataFrame operators: curation, aggregates, reports, versions, sketches and models."""
