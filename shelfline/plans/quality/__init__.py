"""Audits of parsed values, product codes and the brand dictionary."""
