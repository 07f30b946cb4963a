"""Generic DataFrame transformations that do not depend on a specific table."""
