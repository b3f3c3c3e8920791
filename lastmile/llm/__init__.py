"""Training-data operators: quality, privacy, de-duplication, packing, tokens and language."""
