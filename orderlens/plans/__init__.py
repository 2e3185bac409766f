"""Order business logic as DataFrame transformations that return results without publishing them."""
