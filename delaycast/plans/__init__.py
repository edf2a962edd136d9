"""Whole jobs over a data folder, composed from the operators."""
