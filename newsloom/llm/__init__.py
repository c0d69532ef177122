"""Operators that turn a table of documents into training data for language models.

The source audit and the conversation trie return summaries. Every other operator takes a DataFrame
with an integer ``doc_id`` and a ``text`` column, and returns it with result columns added. These
operators handle edge cases consistently:

* Null text is treated as empty. A row with a null ``doc_id`` is processed like any other.
* Texts are never truncated. A task holds a slice of up to 1 MiB, or a single longer text.
* Each input row produces one output row, including duplicates; empty input produces empty output.
* Other columns pass through, unless a result column with the same name overwrites them.
"""
