"""Models trained on the shop's traffic and order data."""
