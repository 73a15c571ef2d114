"""Readers and writers for reviews, key-value stage files, reports, stopword lists and tables."""
