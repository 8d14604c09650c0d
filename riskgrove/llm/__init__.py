"""Text preprocessing for language model training: cleaning, deduplication, counting and packing.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise:

* null text is treated as an empty string, and long texts are never truncated;
* each row is evaluated on its own text, so duplicate rows and rows with duplicate or null ids
  each produce one result, and an empty input produces an empty result;
* other columns never affect the result. When they are passed through, an output column replaces
  any input column of the same name.
"""
