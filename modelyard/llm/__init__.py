"""Text corpus preprocessing for language-model training.

Operators take DataFrames with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

* null text is treated as empty, and texts are never truncated;
* every input row is a document, including duplicate rows and rows with a null id;
* other input columns are never read, so they cannot cause name collisions;
* empty input produces an empty result with the usual schema.

``queries`` applies each operator to the tables in a data directory. Nothing else in the library
depends on this package.
"""
