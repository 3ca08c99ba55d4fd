"""Preparation of text for training language models: scans, filters, joins and packing."""
