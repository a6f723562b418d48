"""Text preprocessing for language model training: scoring, deduplication, tokenization and packing.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, they all handle edge cases the same way:

* Null text is treated as an empty string, and long text is never truncated.
* Every input row gets a result, including duplicate rows and rows with a null id. Where the
  smallest id takes precedence, null ids sort last.
* Other columns pass through unchanged, regardless of their names and values, unless they have
  the same name as an output column, in which case they are overwritten.
* An empty input produces an empty result with the usual schema.
"""
