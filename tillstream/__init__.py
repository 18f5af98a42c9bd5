"""Streaming and batch analytics for e-commerce events, built on Apache Spark."""

__version__ = "0.2.0"
