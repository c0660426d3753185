"""Jobs that evaluate logged scores and monitor new ones."""
