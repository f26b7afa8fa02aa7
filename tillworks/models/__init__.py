"""Models trained on the purchase history and the product catalog."""
