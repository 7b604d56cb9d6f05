"""Reusable DataFrame operators.

* ``columns``       projection with renaming, constant tags
* ``keys``          dense ordered ids and natural-key lookups (checked broadcast, salted hot keys)
* ``quality``       not-null, primary-key, foreign-key and range checks as report rows
* ``sketches``      distinct-count, quantile and heavy-hitter estimates
* ``graph``         connected groups of records that share keys
* ``cooccurrence``  item pairs shared by many baskets, by blocked matrix products
"""
