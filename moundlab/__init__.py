"""moundlab: pitch-tracking analytics on Spark.

Raw pitch pulls are merged into a current pitch table, enriched with
strike-zone, count, base-state, leverage and sequence features, rolled up
into pitcher and batter profiles, and turned into league, platoon, pressure
and matchup reports. Every step is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
