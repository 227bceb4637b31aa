"""Reverse search on Apache Spark: match standing text queries against incoming documents."""

__version__ = "0.1.0"
