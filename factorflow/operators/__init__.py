"""DataFrame-to-DataFrame operators: changelog views, as-of lookups, scaling and codecs."""
