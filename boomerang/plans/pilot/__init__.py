"""Jobs that set up and evaluate the call pilot."""
