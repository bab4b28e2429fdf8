"""The fraud model: gradient-boosted trees on six scaled features."""
