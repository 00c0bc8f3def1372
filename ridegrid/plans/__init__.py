"""Plans: curation, merge and analytics expressed over DataFrames."""
