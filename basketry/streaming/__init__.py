"""Continuous jobs over arriving invoice lines."""
