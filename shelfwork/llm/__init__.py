"""Prepare text corpora for language-model training: extraction, filtering, deduplication, mixing and tokenization.

Row-wise operators return their input with result columns added. An input column with the same name as a result
column is overwritten, and all others pass through. Nothing else in the library depends on this package.
"""
