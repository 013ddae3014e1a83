"""Convert conversations in various formats into training text with a loss mask."""
