"""Cleaning, warehousing and risk analytics for mutual fund data on Apache Spark."""

__version__ = "0.2.0"
