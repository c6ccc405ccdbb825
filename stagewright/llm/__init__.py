"""Operators that turn crawled pages and raw documents into training data for language models.

| Module | Purpose |
| --- | --- |
| `warc` | Write web archives, make whole-file gzip archives seekable, and read them by index |
| `html_text` | Extract the main text of pages, detecting per-host boilerplate from repeated content |
| `quality` | Record rule failures in a ledger, and apply versioned policies to it |
| `licenses` | Detect licence texts and notices |
| `language_model` | Score documents with a stupid-backoff n-gram model |
| `jaccard` | Cluster near duplicates by the exact Jaccard similarity of their shingles |
| `substrings` | Remove duplicate substrings that appear in an earlier document |
| `neighbours` | Run nearest-neighbour search over embeddings |
| `bpe` | Encode and decode with a byte-level BPE vocabulary |
| `packing` | Pack tokens into context windows with a fixed proportion from each source |
| `jobs` | Run these operators on a directory of tables |

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only NumPy and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
