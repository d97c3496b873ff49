"""Tillhouse: a near-real-time retail warehouse on Apache Spark."""

__version__ = "0.2.0"
