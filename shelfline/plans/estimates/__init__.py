"""Approximate summary statistics."""
