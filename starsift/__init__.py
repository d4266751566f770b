"""Customer-feedback analytics on Spark: collect, clean, score, load and report on app-store reviews."""

__version__ = "0.1.0"
