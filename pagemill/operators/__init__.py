"""DataFrame-to-DataFrame jobs, one module per family."""
