"""DataFrame-to-DataFrame operators of the air-quality jobs."""
