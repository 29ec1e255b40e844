"""Object-detection analytics on Apache Spark.

Stages detections from media files and camera feeds, loads them into a cleaned warehouse table and builds reports.
Also detects infraction events from zone cameras, and profiles and prepares any flat table for modelling.
"""

__version__ = "0.1.0"
