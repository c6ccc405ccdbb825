"""Generic DataFrame transformations that neither write tables nor depend on a specific table."""
