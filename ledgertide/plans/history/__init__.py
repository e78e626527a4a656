"""Maintenance of the stored transaction history."""
