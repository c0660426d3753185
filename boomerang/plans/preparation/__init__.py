"""Jobs that build and validate the feature tables."""
