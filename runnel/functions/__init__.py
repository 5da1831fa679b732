"""Column expressions: payload codecs, text normalization and time helpers."""
