"""Orchard crop-protection analytics on Spark.

From treatment logs exported per farm, product catalogs and weather-station readings,
the jobs in this package work out, for every farm, field, variety and treatment reason,
which application currently protects the crop, how many days and how much rain have
passed since, and whether a new application is due.
"""

from sprayguard.settings import Settings

__all__ = ["Settings"]
