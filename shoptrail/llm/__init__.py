"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Documents have a ``text`` column and, where order or identity matters,
an integer ``doc_id``. Other columns pass through unless overwritten by an output column of the same name.

Nothing else in shoptrail imports this package, and it is the only one that requires the ``llm`` extra.
"""
