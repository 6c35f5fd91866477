"""DataFrame transformations and operators that merge DataFrames into stored tables."""
