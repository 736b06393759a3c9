"""Text preprocessing for language model training: deduplication, filtering, search and tokenization.

Most operators take a DataFrame with ``doc_id`` and ``text`` and return all of its rows and columns plus their output
columns. An output column replaces an input column of the same name; all others are preserved, regardless of name.
"""
