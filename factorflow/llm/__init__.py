"""Jobs that prepare text corpora for training language models, on tables of documents.

Each module holds one operator with a general interface and, at its end, the job
that applies it to a folder of tables. Documents have at least the columns
``doc_id`` and ``text``; a null text counts as empty.
"""
