"""gridcast: Spark jobs for head-to-head games between two teams.

The library turns stored schedule and statistics web pages into clean
tables, merges per-team statistics into profiles, builds home-minus-visitor
feature differences with an outcome label, splits and scales them
reproducibly, trains MLlib classifiers, scores upcoming games and compares
models against the results that later arrive.  Every step is a function
from DataFrames to DataFrames (or from columns to columns) so that Spark
plans, partitions and shuffles the work.
"""

__version__ = "0.1.0"
