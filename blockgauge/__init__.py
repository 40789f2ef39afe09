"""Code-smell analytics for large collections of block-based programming projects, on Spark."""

import sys

from pyspark import cloudpickle

from blockgauge.catalog import Catalog, Smell
from blockgauge.corpus import Corpus, StudyRules, load_corpus
from blockgauge.session import build_session

__all__ = ["Catalog", "Corpus", "Smell", "StudyRules", "build_session", "load_corpus"]

# Pickle the helpers used in Python tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
