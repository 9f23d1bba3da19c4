"""Operators that turn a raw crawl into training data for language models.

All operators follow the same conventions:

- They read only the specified columns, so other input columns cannot collide with internal ones.
- Null text is treated as an empty string, and an empty input produces an empty result.
- Rows with a null id cannot be reported on and are dropped. Each operator documents how it handles duplicates.
- Data that is read twice is first materialized under ``spark.checkpoint.dir``, so executor loss is tolerated.
"""
