"""DataFrame transformations, statistics and model fitting."""
