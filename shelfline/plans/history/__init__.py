"""Listing and price history."""
