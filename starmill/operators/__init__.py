"""Generic, skew-resistant DataFrame operators that are independent of the sales tables."""
