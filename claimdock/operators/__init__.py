"""DataFrame transformations that make up the stages of a load."""
