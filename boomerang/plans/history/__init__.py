"""Jobs that audit signup dates and customer history."""
