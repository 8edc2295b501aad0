"""Training-data preparation: quality, duplicates, mixing, packing, archives."""
