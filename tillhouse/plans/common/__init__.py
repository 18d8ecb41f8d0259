"""Shared helpers for the plans and their reference SQL."""
