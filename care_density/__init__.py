"""Health-care access by ZIP code, computed with Spark.

The package loads census, hospital and provider deliveries into keyed tables,
derives people-per-doctor and providers-per-specialty reports per ZIP code,
answers the lookup server's questions in bulk, and profiles the quality of
each delivery.  Every step is a DataFrame transformation, so Catalyst plans it
and it scales with the cluster.

Layout:

* ``schemas``     - input, stored and export schemas and keys.
* ``sources``     - readers for deliveries, the versioned table store, sinks.
* ``functions``   - column expressions (validation, parsing, ratios, geometry).
* ``operators``   - reusable relational building blocks (keyed reduce, upsert,
                    bulk lookup, connected components, nearest neighbour).
* ``plans``       - the jobs: loads, reports, lookups, audits and analytics.
* ``streaming``   - Structured Streaming jobs over arriving files and the
                    request log.
"""

__version__ = "0.1.0"
