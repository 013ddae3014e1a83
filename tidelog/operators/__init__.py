"""Skew-resistant DataFrame operators that stay distributed when a hot key has most of the rows."""
