"""Operators that prepare a text corpus for training a language model.

Each module implements one DataFrame operator; :mod:`loanlab.llm.queries` applies them to a directory of tables.
Documents have an integer ``doc_id`` and a ``text`` column. Words are delimited by ASCII whitespace.
"""
