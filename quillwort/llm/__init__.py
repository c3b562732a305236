"""Operators that prepare training data for language models.

Nothing else in the library imports this package. Its operators share these conventions:

* A document table has an integer ``doc_id`` and a ``text`` column. Both are nullable, and duplicate
  rows are allowed. Where order matters, documents are sorted by id, nulls last.
* An operator that adds columns passes all other columns through, regardless of name. An input
  column with the same name as an added column is overwritten.
* Empty input produces an empty result with the usual schema.
* Texts are always read in full. Memory per task is bounded by a few megabytes of text, or by a
  single document if that is larger.
"""
