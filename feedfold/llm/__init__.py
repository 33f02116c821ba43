"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing.

Unless its docstring says otherwise, every operator in this package

- returns one output row per input row, including duplicates, and no rows for an empty input;
- treats null text as an empty string, and never truncates long text;
- passes extra columns through unchanged, except that an output column overwrites one with the same name.

Intermediate results are checkpointed to ``spark.checkpoint.dir``, so they survive executor loss.
"""
