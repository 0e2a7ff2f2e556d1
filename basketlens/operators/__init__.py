"""Reusable DataFrame operators: filters, rankings, profile reduction, feature families, sketches."""
