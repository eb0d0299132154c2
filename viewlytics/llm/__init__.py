"""Training-data preparation: filters, near-duplicate search, sharding, formatting and tokenising of text tables."""
