"""Preparing text for the training of language models: extraction, filters, near copies, mixing, packing."""
