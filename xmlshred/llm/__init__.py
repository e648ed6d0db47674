"""Operators that turn a text corpus into training data: filtering, deduplication,
mixing, packing, token output, web-page text and archives, and vector search."""
