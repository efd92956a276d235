"""Text corpus preprocessing for language-model training. Nothing else in hourmesh depends on this.

Unless documented otherwise, operators take documents with an integer `doc_id` and a `text` column,
treat null text as empty, and ignore all other columns regardless of name. Texts are never
truncated, and empty input produces empty output.
"""
