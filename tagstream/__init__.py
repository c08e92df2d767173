"""Batch and streaming hashtag analytics for social media posts on Apache Spark."""

__version__ = "0.1.0"
