"""Reusable, domain-independent DataFrame operations."""
