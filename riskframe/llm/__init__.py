"""Prepare a text corpus for language-model training: extract, filter, deduplicate, tokenize, pack and shard.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless documented
otherwise, they all follow these rules:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- A document is identified by its id and text. Rows that match on both are one document and get the same
  result; different texts with the same id are different documents. A null id is a valid id.
- Documents are ordered by id, nulls first, and then by a hash of the text. This order breaks all ties.
- Other columns pass through unchanged, whatever their names, unless an output column has the same name and replaces them.
- Empty input produces empty output.

``jobs`` applies the operators to the tables in a data directory.
"""
