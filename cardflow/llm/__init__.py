"""Operators that prepare text for training language models.

Each module holds one operator as a ``DataFrame -> DataFrame`` transform;
``queries`` applies them to whole tables with production parameters.
"""
