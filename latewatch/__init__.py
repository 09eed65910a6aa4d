"""Delivery-performance analytics and late-delivery prediction for marketplace orders, on Spark."""

__version__ = "0.1.0"
