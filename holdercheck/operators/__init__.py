"""DataFrame-to-DataFrame transformations. None of them modify stored tables."""
