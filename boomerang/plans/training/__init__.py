"""Jobs that train the production model and build a release."""
