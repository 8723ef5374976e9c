"""DataFrame-to-DataFrame operators of the marketplace jobs."""
