"""Readers for the landed inputs: tables, catalogs, exports, station files and pages."""

from sprayguard.sources.tables import OrchardTables

__all__ = ["OrchardTables"]
