"""Training and scoring for the production logistic model and its boosted challenger."""
