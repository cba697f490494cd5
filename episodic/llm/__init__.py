"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes and returns DataFrames; nothing else in the library
imports this subpackage.  Input tables follow one layout: ``documents``
(``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels``
(``doc_id``, ``quality``, ``toxic``) and ``embeddings`` (``vec_id``,
``embedding``, ``label``).
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their job; the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
