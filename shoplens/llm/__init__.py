"""Preparation of training text: quality and safety scoring, near-duplicate
removal, mixing and packing of document collections."""
