"""Point-in-time company fundamentals on Spark, with the version history of each reported value."""

__version__ = "0.1.0"
