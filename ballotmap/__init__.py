"""Vote tabulation and polling-place location analytics on Spark.

The package turns raw election returns into map-ready tables: it totals votes
by candidate and polling place, labels candidates and parties, computes shares
of the valid vote, numbers the places, resolves their addresses against a
gazetteer table, clamps and spreads their coordinates, and writes keyed JSON,
per-candidate JSON and summary CSV files.

Modules:

* ``functions`` - Column-to-Column helpers (keys, addresses, labels, shares, coordinates).
* ``sources``   - readers and writers (typed CSV, encodings, keyed JSON, map files).
* ``operators`` - DataFrame-to-DataFrame steps (filters, tallies, joins, ids, geocoding...).
* ``plans``     - end-to-end jobs built from the operators, one per published query.
* ``streaming`` - Structured Streaming versions of the running totals.
"""

__version__ = "0.1.0"
