"""Ingest, validate and analyse weekly holdings snapshots of many portfolios with Spark."""

__version__ = "0.1.0"
