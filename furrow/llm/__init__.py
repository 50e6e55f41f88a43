"""Preparation of language-model training corpora: filters, de-duplication, mixing, sharding and packing."""
