"""Operations on text corpora for language-model training data.

Each module holds one operation: mixing sources to target weights, deleting repeated
lines, chat formatting, near-duplicate groups, benchmark decontamination, exact vector
search, main-text extraction from HTML, corpus language-model scores, quality scores and
sharding. ``jobs`` applies them to the named tables of a data folder.
"""
