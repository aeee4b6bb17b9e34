"""Text corpus operators: cleaning, de-duplicating, mixing and tokenising documents for language-model training.

Each module holds one operator as plain DataFrame functions plus the report that applies it to the
stored ``documents`` (or ``embeddings``) table.  Nothing outside this package imports it.
"""
