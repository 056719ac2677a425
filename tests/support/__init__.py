"""Shared test helpers: edge-case tables, reference jobs and models, and result assertions."""
