"""Report queries: DataFrame transformations that return results without publishing them."""
