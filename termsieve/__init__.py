"""Find the words that distinguish the categories of a labelled corpus, on Apache Spark."""

import sys

from pyspark import cloudpickle

from termsieve.operators.counts import corpus_counts, word_count
from termsieve.operators.selection import (
    distinctive_terms,
    merged_dictionary,
    select_terms,
)
from termsieve.operators.terms import TermRule, as_corpus
from termsieve.operators.word_lists import WordList
from termsieve.runtime import build_session
from termsieve.sources.keyed import LAYOUTS, read_keyed, write_keyed
from termsieve.sources.lines import read_lines
from termsieve.sources.reviews import read_reviews
from termsieve.sources.stopwords import read_stopwords

__all__ = [
    "LAYOUTS",
    "TermRule",
    "WordList",
    "as_corpus",
    "build_session",
    "corpus_counts",
    "distinctive_terms",
    "merged_dictionary",
    "read_keyed",
    "read_lines",
    "read_reviews",
    "read_stopwords",
    "select_terms",
    "word_count",
    "write_keyed",
]

# Pickle the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
