"""Models trained on order lines. Those that take a ``cutoff`` train only on lines before it."""
