"""DataFrame transformations. I/O belongs in `sources`, `sinks` and `jobs`."""
