"""Jobs that produce scores, explanations and decisions for orders and requests."""
