"""Convert scores into risk bands, recommended operator actions and explanations based on historical orders."""
