"""Operators that prepare text corpora for language-model training.

Exact and near-duplicate removal, language identification, main-text extraction from web
pages, personal-data spans, language-model scores, tokenisation, mixing of sources, sharding
and exact vector search. Nothing outside this package imports it.

Functions sent to Python workers are pickled by value, so a cluster needs no copy of the
package on its workers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
