"""Column-level helpers shared by the analyses."""
