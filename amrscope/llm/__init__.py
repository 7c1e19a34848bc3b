"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text``
(further columns are ignored or kept, as its docstring says) and returns a
DataFrame; :mod:`amrscope.llm.queries` applies them to a folder of tables.
"""
