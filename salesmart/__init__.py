"""A sales warehouse on PySpark: profile, clean, model, audit, publish and report order lines."""

__version__ = "0.1.0"
