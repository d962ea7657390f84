"""Cohort retention, trend and service-quality analytics for support incidents, built on Spark."""

__version__ = "0.1.0"
