"""Operators that prepare a text corpus for language-model training. Nothing else in the library depends on them.

Every operator processes texts of any length without truncation, returns no rows for empty input, and tolerates extra
columns with any name. Each operator's docstring describes how it handles nulls, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# These modules run inside tasks. Pickle them by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
