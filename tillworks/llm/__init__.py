"""Operators that turn raw documents and web pages into training data for language models.

A document DataFrame has ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

* it returns one row per input row, including duplicate rows and rows with null or duplicate ids;
* null text is treated as empty, and long text is never truncated;
* empty input produces an empty result with the usual schema;
* it reads only its documented columns, so other columns can have any name. Functions that filter
  or repeat documents return all input columns unchanged.
"""
