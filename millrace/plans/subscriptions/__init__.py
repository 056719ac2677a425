"""Subscription jobs: export ingestion, viewing quality, churn features and churn models."""
