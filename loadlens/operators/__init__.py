"""Analyses implemented as DataFrame transformations. They never read the system clock or the tracking tables.

Snapshots and trace events must come from a single database (see :func:`loadlens.sources.landed.filter_by_database`).
They may be unordered and may contain duplicates from redelivery.
"""
