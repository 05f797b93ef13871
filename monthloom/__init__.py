"""Spark pipelines that turn monthly files into clean tables, star schemas and feature panels."""

__version__ = "0.1.0"
