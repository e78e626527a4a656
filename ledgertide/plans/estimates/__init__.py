"""Approximate metrics and machine learning models."""
