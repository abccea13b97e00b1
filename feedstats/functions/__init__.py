"""Column functions: JSON codec, text, and time."""
