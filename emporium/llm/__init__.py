"""Operators for preparing language-model training text.

Every operator takes DataFrames (or a text column) and parameters and returns DataFrames (or a
column); ``emporium.llm.jobs`` applies each of them to a folder of tables.

- ``exact_dedup``    groups documents with identical text
- ``toxicity``       trains and applies a toxicity classifier
- ``pieces``         encodes text into vocabulary pieces and back
- ``pseudonyms``     replaces personal numbers, dates and addresses by keyed pseudonyms
- ``decontaminate``  finds benchmark passages in documents
- ``language``       identifies the language of a text, or rejects it
- ``token_counts``   counts tokens without listing them
- ``lattice_lm``     scores text under a subword language model
- ``token_files``    writes token ids as flat binary files and reads them back
- ``simhash``        groups documents whose fingerprints differ in few bits
"""
