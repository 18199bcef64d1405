"""General-purpose DataFrame operators that produce exact results under heavy data skew."""
