"""End-to-end jobs built from the operators: tabulation, locating, map-file export and the published queries."""
