"""Text preprocessing for language model training: filtering, deduplication, scoring, tokenization, packing and storage.

Document operators take a DataFrame with `doc_id` (bigint) and `text`. Null text is treated as empty, and a word is
a sequence of characters other than space, tab, line feed, vertical tab, form feed and carriage return. Token IDs are
serialized as binary values of little-endian unsigned 32-bit integers, allowing zero-copy reads with `numpy.frombuffer`.
"""
