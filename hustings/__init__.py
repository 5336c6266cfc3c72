"""Hustings: Apache Spark analytics on what forums and live feeds say about candidates."""

__version__ = "0.1.0"
