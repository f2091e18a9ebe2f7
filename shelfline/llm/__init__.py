"""Prepare a text corpus for language model training: cleaning, mixing, encoding and archiving.

Operators take a DataFrame and the names of their input columns. Other columns are ignored or passed
through unchanged, regardless of name. IDs are integers, null text is treated as empty, and empty
input produces empty output. Nothing else in the library depends on this package.
"""
