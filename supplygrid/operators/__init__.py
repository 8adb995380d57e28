"""DataFrame transformations that make up the jobs."""
