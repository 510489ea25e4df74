"""Text preparation for language-model training: scoring, filtering, deduplication and mixing.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns (``page_id`` and ``url`` for
the URL filter). Other columns are ignored or passed through, regardless of their names. The rest
of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
