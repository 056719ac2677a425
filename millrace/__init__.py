"""Millrace: Spark jobs that take business data from landed files to KPIs and scored predictions."""

__version__ = "0.1.0"
