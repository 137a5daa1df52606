"""Operators that prepare large document collections for language-model
training: language and quality labels, near-duplicate and repeated-passage
removal, fingerprints, token counts, encoding, language-model scores and
source mixing.

Every operator takes DataFrames and returns a DataFrame. They read only the
columns they are told to read, so other columns of any name do no harm.
"""
