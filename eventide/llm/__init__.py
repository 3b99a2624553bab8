"""Training-data operators for text corpora: scoring, deduplication, mixing,
packing, chat formatting, HTML extraction, token files and vector search.

Each module holds one operator as functions over DataFrames; ``queries`` applies
them to the tables of a data folder.
"""
