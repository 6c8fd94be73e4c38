"""Scalar column expressions: text cleanup, number parsing, dates, bins and scores."""
