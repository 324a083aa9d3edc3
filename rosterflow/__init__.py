"""rosterflow: Spark jobs that turn student-record deliveries into clean tables.

The package is a set of plain ``DataFrame -> DataFrame`` and ``Column -> Column``
functions.  ``functions`` holds column expressions (date parsing, status rules),
``operators`` the reusable table operations (first/last row per key, ordered
positions, forward fill, graph closure, table corrections), ``sources`` the
readers and writers, ``plans`` the jobs and reports built from them, and
``streaming`` the continuously running variants.
"""

__version__ = "0.1.0"
