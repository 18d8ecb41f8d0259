"""Generic DataFrame operators. They contain no retail logic and are all robust to key skew."""
