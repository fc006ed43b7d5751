"""Road-collision analytics on Spark.

The library reads police crash-report extracts (units, person, charges,
damages, endorsements, restrictions), answers the road-safety questions of the
crash report as lazy DataFrame plans, keeps the answers current over arriving
rows, and stores them as CSV.

Subpackages:

* ``functions``  – category labels, row predicates and scalar parsers.
* ``operators``  – domain-free relational building blocks (key-set filters,
  top-k, rank bands, eager pair counts, sketches, connected components).
* ``sources``    – table loading, CSV scans and answer sinks.
* ``plans``      – the analyses and the batch report built from the above.
* ``streaming``  – incremental versions over rows arriving as streams.
"""

__version__ = "0.1.0"
