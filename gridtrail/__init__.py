"""gridtrail: Spark jobs over the snapshot history of production schedules.

Supplier spreadsheets (values and cell colours) are stored as a history of
per-sheet snapshots.  The modules of this package turn that history into
tables, measure its quality, find what changed, reconcile keyed registries
and build the portfolio, material-usage and document-routing reports.

Layout:
  sources    reading the stored tables and the snapshot JSON
  functions  column expressions (date parsing, colour names, code expansion)
  operators  DataFrame-in, DataFrame-out building blocks
  plans      the jobs, composed from operators
  streaming  incremental loading with Structured Streaming
"""

__version__ = "0.1.0"
