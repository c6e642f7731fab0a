"""Analytical reports on the library data, returned as DataFrames.

Conventions shared by all reports:

* An id is *known* if it has a matching row in the referenced table. Reports by id include null
  and unknown ids; reports by name include only known ones.
* Names and titles are shown as entered, and different ids with the same name stay separate rows.
* Ratios are rounded exactly to two decimal places, half away from zero.
* Ties are broken by the lower id, so results are deterministic.
"""
