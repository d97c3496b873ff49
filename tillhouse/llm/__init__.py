"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``; `jobs` applies
each one to a data folder. Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated.
- Each row is a separate document, so rows with a null or duplicate ``doc_id`` each get a result.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored. Added columns overwrite existing columns of the same name.
"""
