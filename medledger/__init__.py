"""medledger: clinical and billing analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- declared schemas and normalising readers for the raw tables.
* ``functions`` -- column expressions (id folding, text dates, ages, numbers, rates).
* ``operators`` -- reusable table operators (code-set matching, effective-dated
  joins, latest-per-key, exact percentage samples, snapshots, quarantine ...).
* ``plans``     -- the jobs: depression measure, safety-net worklist, lab billing,
  panel transfer, days supply, reports.
* ``streaming`` -- incremental and Structured Streaming forms of the feeds.
"""

__version__ = "0.1.0"
