"""Spark analytics for e-commerce events: views, cart additions and purchases."""

__version__ = "0.1.0"
