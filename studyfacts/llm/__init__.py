"""Operators that turn a raw text corpus into training data for language models.

``warc``              Read and write Zstandard-compressed web archives.
``exact_dedup``       Exact deduplication, ignoring whitespace differences.
``simhash``           Near-duplicate detection by SimHash fingerprint distance.
``suffix_dedup``      Deduplication of passages that appear in an earlier document.
``line_dedup``        Deduplication of lines repeated across many documents.
``decontamination``   Detection of benchmark questions, including variants with different names and numbers.
``toxicity``          Toxicity classification with two Kneser-Ney models.
``text_scoring``      Text likelihood under a context-mixing model and a word-count model.
``importance``        Importance sampling to match a target corpus.
``collocations``      Collocation mining.
``chat``              Formatting of conversations as training text with a loss mask.
``token_files``       Huffman-coded storage of token IDs.
``packing``           Batching that minimizes padding.
``queries``           Entry points that apply each operator to its input table, called as ``query(spark, data_dir)``.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
