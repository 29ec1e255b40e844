"""Text corpus preprocessing for language model training. See ``README.md`` in this directory for a guide.

Operators take a DataFrame with a ``text`` column and, where documented, an integer ``doc_id``. Other columns pass
through unchanged, unless an output column of the same name overwrites them. Null text is treated as an empty
string. Operators may evaluate their input more than once, so it must be deterministic.

Nothing outside this package imports it.
"""
