"""DataFrame -> DataFrame transformations and aggregates over state vectors."""
