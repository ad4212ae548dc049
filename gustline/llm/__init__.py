"""Operators that turn a corpus of text documents into training data.

Every operator takes a DataFrame of documents and names of its id and text
columns, and returns a DataFrame.  Each module also holds the job of
(session, folder) that applies its operator to the ``documents`` table.
Intermediate tables are written under ``spark.checkpoint.dir``.
"""
