"""Cleaning and reporting rules as built-in column expressions. Each takes a column or its name."""
