"""Oil and gas production and well-registry warehouse on Apache Spark."""

__version__ = "0.1.0"
