"""Footfall analytics for camera feeds on Apache Spark: visitor counts, peak times, dwell time and demographics."""

__version__ = "0.2.0"
