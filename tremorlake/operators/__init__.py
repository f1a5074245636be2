"""Generic DataFrame transformations with no earthquake-specific logic."""
