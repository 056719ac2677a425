"""Airline jobs: on-time report ingestion, dashboard metrics and delay models."""
