"""Corpus preparation for language models: filtering, deduplication, decontamination, search and tokenising.

Each module holds one operator and the job that applies it to a table of the corpus folder.
"""
