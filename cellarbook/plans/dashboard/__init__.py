"""Datasets for the dashboard's cards, filters, charts and detail table."""
