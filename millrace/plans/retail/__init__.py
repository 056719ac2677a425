"""Retail jobs: order export ingestion and order-line sales reports."""
