"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator with its docstring stating what it returns for
nulls, empty texts, ties and repeated rows; :mod:`joblake.llm.queries` applies
them to the ``documents`` and ``embeddings`` tables of a folder.
"""

from pyspark import cloudpickle

import joblake.llm as _package

# Functions of this package travel to the executors by value, so that a cluster
# needs no installed copy of the library.
cloudpickle.register_pickle_by_value(_package)
