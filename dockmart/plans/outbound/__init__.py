"""Outbound logistics: preps and their lines, shipments, parcels and trucks.

Each module has ``with_...`` functions that enrich prep headers with one subject area's columns. Its jobs report
on that area alone; the fact table chains all the functions to minimize scans and shuffles of the headers.
"""
