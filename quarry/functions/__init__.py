"""Column expressions: parsing, decoding, masking and safe statistics."""
