"""Models trained on silver events."""
