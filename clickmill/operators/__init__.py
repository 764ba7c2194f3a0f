"""DataFrame transformations for each pipeline stage, from CSV export to report."""
