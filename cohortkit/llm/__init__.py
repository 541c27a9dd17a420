"""Operators that turn a text corpus into training data for language models.

All operators read the columns ``doc_id`` (an integer) and ``text`` and follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* Invalid UTF-8 bytes are decoded as the Unicode replacement character.
* A null ``doc_id`` is treated as an id of its own and sorts last.
* Other columns are never read or overwritten, regardless of their names.
* Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
