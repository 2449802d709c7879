"""Column functions: message decoding, row rules and seeded values."""
