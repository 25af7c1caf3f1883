"""panelforge: panel-data preparation and fixed-effects panel regression on Spark.

The library turns messy yearly source tables (plant listings, emission filings,
economic series, surveys, registrations, climate text records, policy windows)
into one entity-by-period panel, and analyses that panel with descriptive
statistics, correlations, two-way fixed-effects least squares, robust errors and
specification tests.  Every pass over rows is a Spark DataFrame job; the driver
only sees results whose size depends on the number of model terms or periods.

Subpackages
-----------
functions   Column-level helpers: number parsing, text keys, header cleaning.
sources     Readers for numbered text lines, preamble CSV, workbooks; sinks.
operators   Panel grid, treatment flags, reshaping, descriptive aggregates,
            fixed-effects regression and diagnostics.
plans       The jobs: cleaning each source, building the panel, reports.
streaming   Incremental jobs over emission filings.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
