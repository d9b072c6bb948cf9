"""Transform raw feeds into cleaned, typed and joined staging tables."""
