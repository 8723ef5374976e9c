"""Room-rental marketplace analytics on Spark DataFrames.

The package matches vacant rooms to renters along transit lines, rebuilds
validity periods from JSON edit logs, annotates matches with stop counts and
loads the raw community feeds.  Every operator is a function from DataFrames to
a DataFrame; the ``plans`` modules wire them into jobs that read a folder of
tables, and ``streaming`` keeps selected results current as input arrives.
"""

from roomfit.config import MatchConfig, DEFAULT_MATCH_CONFIG

__all__ = ["MatchConfig", "DEFAULT_MATCH_CONFIG"]
