"""Prepare a text corpus for training a language model: clean, deduplicate, decontaminate, tokenize and shard it.

Every operator takes a DataFrame of documents and, unless it is a filter, returns every row with result columns added.
The following guarantees apply to all operators; each operator's docstring describes how it handles edge cases.

* Other columns pass through unchanged, whatever their names. A column named like a result column is overwritten.
* Texts are never truncated. An empty input produces an empty DataFrame with the usual output schema.
* Results do not depend on how the input is partitioned or ordered.
* Intermediate tables are written to the shared checkpoint directory, so executor loss only reruns in-flight tasks.
"""

from latecast.shipping import register_pickle_by_value

# Models serialized to the executors reference helpers throughout the package, so pickle all of it by value.
register_pickle_by_value("latecast")
