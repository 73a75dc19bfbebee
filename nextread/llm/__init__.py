"""Text corpus preparation for LLM training: cleaning, deduplication, mixing, tokenization and archiving.

A documents table has an integer `doc_id` and a `text` column; some operators also read `lang` or `source`. Unless
documented otherwise, null text is treated as empty, text is never truncated, duplicate rows each produce a result,
null ids are passed through, empty input produces empty output, and extra columns are ignored regardless of their
names. Operators that filter or upsample documents return the input columns unchanged.
"""
