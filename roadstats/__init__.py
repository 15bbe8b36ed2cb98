"""roadstats: traffic-offence analytics on Spark.

The library cleans a raw violation feed, combines it with violations derived
from camera images, reports counts by time, type and place, finds hotspots,
serves the dashboard's filtered tables and exports, and applies the helmet,
triple-riding and red-light rules to object detections.  Every step is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
