"""Prepare, validate, model and score labelled fraud data on Spark."""

__version__ = "0.1.0"
