"""DataFrame operators for profiling, cleaning, modelling, validating and reporting order lines."""
