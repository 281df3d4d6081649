"""forumlens: sentiment analytics over forum comments, built on Spark SQL and MLlib.

Raw comment text becomes clause-aware n-gram features, two one-vs-rest
classifiers (positive, negative) are trained on hand-labelled comments, the
whole corpus is scored, and the shares of flagged comments are reported by
story title, day, US state and score.  Every operator is a DataFrame (or
Column) transformation; nothing per-row runs in Python.
"""

__version__ = "0.1.0"
