"""Training-data operators: document filters, near-duplicate search, mixing, packing and archives."""
