"""Models trained on the captures."""
