"""DataFrame-to-DataFrame operators: filters, tallies, joins, ids, geocoding, coordinates and reports."""
