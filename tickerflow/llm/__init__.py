"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

- Page filtering and text extraction: ``url_filter``, ``main_text``.
- Document scoring and classification: ``quality``, ``licenses``, ``secret_scan``, ``language_model``.
- Deduplication and similarity search: ``near_duplicates``, ``hash_forest``.
- Training data assembly: ``mixing``, ``pieces``.

``queries`` applies each operator to its input table. Operators select only the columns they need, so extra
input columns never collide with the columns they create.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
