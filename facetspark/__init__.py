"""facetspark: faceted text search and search-log analytics as Spark jobs.

Catalogue records arrive as a change log of field rows or as XML uploads; the
library keeps the current record per id, builds postings and a term
dictionary, answers searches (single or whole logs at once) with facets,
ranking, paging, completion and spelling suggestions, and rolls search logs
up into calendar-bucketed top-N statistics. Every operator is an ordinary
DataFrame or Structured Streaming transformation.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
