"""Totals and reports by category, day and hour."""
