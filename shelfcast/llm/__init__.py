"""Operators that prepare a text corpus for training language models.

Covers filtering (toxicity, URLs, benchmark contamination, licenses), deduplication (SimHash,
embeddings, lines), PII sanitisation, tokenisation (counts, token files, packed sequences) and
auditing (Merkle manifest, source divergence). Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
