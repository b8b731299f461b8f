"""Spark-native jobs for satellite active-fire detection feeds.

Two instruments deliver daily CSV feeds with different layouts.  This package
normalizes them into one analysis table (the lake), lands and parses raw
files, maintains the lake, and runs the analyses built on it -- as batch
DataFrame plans and as Structured Streaming jobs.
"""

__version__ = "0.1.0"
