"""Reusable DataFrame operators: cleaning, audits, measures, ordering, sampling, modelling."""
