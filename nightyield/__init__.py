"""Demand forecasting and price recommendations for short-term rentals, built on Apache Spark."""

__version__ = "0.1.0"
