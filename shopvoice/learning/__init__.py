"""Models trained on the shop's own orders, reviews and labels."""
