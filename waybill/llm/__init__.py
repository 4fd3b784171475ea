"""Corpus preparation for language-model training: filters, deduplication, packing and scoring.

Each module holds one operation over DataFrames of texts, conversations or
benchmark items; :mod:`waybill.llm.queries` applies each of them with its
production settings to a folder of tables.
"""
