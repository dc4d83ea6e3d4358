"""Operators that prepare text, web pages, chats and vectors for training language models.

Each module holds one operator with its own general interface; ``jobs``
applies them to the tables of a data folder.  ``arrow``, ``blocks`` and
``components`` hold what several of them share.
"""
