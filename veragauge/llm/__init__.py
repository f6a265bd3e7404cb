"""Operators that turn raw web text into a training corpus for language models.

Unless documented otherwise, an operator takes *documents*: a DataFrame with an integer ``doc_id``
and a ``text`` column. Extra columns never cause name collisions: reports omit them and filters pass
them through unchanged. Empty input produces an empty result.

The rest of the library does not depend on this package.
"""
