"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with `doc_id` and `text` columns. Unless documented otherwise:

* null text is treated as an empty string, and texts are never truncated;
* every row is a separate document, including duplicate rows and rows with a null id;
* empty input produces an empty result with the usual schema;
* extra columns are ignored by reports and passed through unchanged by filters, regardless of their names.

Tasks process a few megabytes of text at a time, but never split a longer document. Size Python worker memory at
tens of times the byte size of the longest text. Only `bpe` and `decontamination` split one text across tasks.
"""
