"""Jobs that audit the raw tables."""
