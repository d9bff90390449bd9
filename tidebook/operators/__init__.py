"""DataFrame transformations for one or more series."""
