"""Text preprocessing for language-model training: cleaning, deduplication, scoring and mixing.

Every operator takes and returns DataFrames. `queries` applies each to a folder of tables.
"""
