"""Next-day bathing-water warnings for many river sites, computed on Spark."""

__version__ = "0.1.0"
