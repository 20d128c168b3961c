"""Structured Streaming transformations and utilities for running them."""
