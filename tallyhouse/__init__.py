"""Tallyhouse loads raw sales records into a validated star schema on Spark, in monthly batches."""

__version__ = "0.1.0"
