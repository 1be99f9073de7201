"""Whole jobs over a folder of input tables.

Each job takes a Spark session and the folder holding ``monthly_volume`` (and,
where needed, ``agency_master``) and returns a DataFrame.  Jobs that persist
results write them under the shared working folder (see
:mod:`monthcast.session`).
"""
