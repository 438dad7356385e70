"""cellwise: batch and streaming geospatial enrichment on Spark.

Hotels (text coordinates, possibly missing) are repaired from a gazetteer,
keyed by geohash cell together with weather observations, and joined cell to
cell.  Around that core the package offers extracts, exports, quality checks,
per-cell and per-point weather statistics, proximity joins and streaming
variants of the main jobs.  Every operator is a lazy DataFrame function built
from Spark's own expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
