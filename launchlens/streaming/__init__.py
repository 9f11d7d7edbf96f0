"""Continuous landing and daily counts of arriving events and form responses."""
