"""Operators that turn a text corpus into training data for language models.

Nothing else in seqlake depends on this subpackage. All its operators follow these rules:

- Text is never truncated. Null text is treated as an empty string.
- Duplicate rows and IDs are treated as separate documents, and null IDs are preserved.
- An empty input produces an empty result.
- An output column overwrites an input column of the same name. Other extra columns have no effect.
- Inputs may be scanned more than once and should be materialized.
- Intermediate tables are written under `spark.checkpoint.dir` to survive executor loss.
"""
