"""Waypost: data cleaning, analytics and recommendations for a registry of travel places, built on Spark."""

__version__ = "0.1.0"
