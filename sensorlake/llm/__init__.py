"""Preparing text for training language models: filters, de-duplication, extraction, packing and tokenizing."""
