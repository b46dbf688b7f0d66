"""Training-data operators: deduplication, tokenizing, packing, filtering, vector search.

Every operator takes and returns DataFrames; `queries` applies each one to the
tables of a data folder.
"""
