"""Reusable table steps built from DataFrame operations."""
