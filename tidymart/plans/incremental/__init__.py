"""Incremental updates to stored results. Batches may arrive out of order and more than once."""
