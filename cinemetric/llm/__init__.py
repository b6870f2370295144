"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages or messages:
byte-pair encoding, token counts, reply threads, repeated lines, near
duplicates, packing, quality rules, URL filters, fingerprints and toxicity.
``queries`` applies them to a folder of tables.
"""
