"""Whole jobs built from the operators: report refresh, price model, sales merge."""
