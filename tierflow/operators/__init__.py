"""DataFrame-to-DataFrame operators of the load layers and their reports."""
