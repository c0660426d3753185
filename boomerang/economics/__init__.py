"""Cost-benefit analysis of calling the customer or holding the order when the score is high."""
