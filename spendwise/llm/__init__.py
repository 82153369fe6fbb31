"""Preparing text for training language models: de-duplication, archives, filters, scans and mixing."""
