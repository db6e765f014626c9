"""Operators that prepare text for training language models.

Each module is one operator; :mod:`stagecraft.llm.queries` applies them to the
tables ``documents``, ``pages``, ``embeddings``, ``labels`` and ``benchmark``.
"""
