"""Analytical queries on the warehouse. Each takes a :class:`~orderloom.model.Shop` and returns a DataFrame.

They assume unique primary keys, but not referential integrity. Unless documented otherwise, orders of every status
are included, null keys form their own group, and ties are broken by the smaller id.
"""
