"""Skew-resistant DataFrame operators that stay exact and distributed when one key holds most of the rows."""
