"""Reusable DataFrame operators of the registry."""
