"""Jobs that estimate the costs and benefits of the intervention policies."""
