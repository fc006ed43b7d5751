"""Operators for preparing language-model training text: filters, deduplication, packing and token files.

Every operator takes and returns DataFrames, works on whole tables and whole
texts, and names the columns it reads as arguments, so tables may carry other
columns.  Work that must survive lost executors is cut with
``DataFrame.checkpoint()`` in the session's shared checkpoint folder.
"""
