"""DataFrame transformations that are independent of where their inputs and outputs are stored."""
