"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames and a job that applies it to a
folder of Parquet tables: quality rules, near-duplicate removal, personal data,
secrets, licences, HTML extraction, tokenization, packing, training order,
nearest neighbours, hard negatives, shared conversation prefixes and repeated
passages.
"""
