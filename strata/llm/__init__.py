"""Operators for preparing text corpora: cleaning, filtering, de-duplication, packing and encoding."""
