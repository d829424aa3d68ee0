"""Catalogue, validate, archive and audit sequencing runs with Spark."""

__version__ = "0.1.0"
