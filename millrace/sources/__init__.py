"""Readers and writers for declared tables, landed files and the warehouse."""
