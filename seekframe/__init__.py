"""seekframe: search tables on Spark.

Derive search tables from source tables and keep them current from change
feeds; filter them by number, date, tag, reference and distance; match, rank,
highlight and summarise text; sort and page the results and join them back to
their source rows; and aggregate the matches.  Every operation is an ordinary
DataFrame or Structured Streaming job, so the work is partitioned and shuffled
by Spark rather than served by a search server.

Layout:

* ``seekframe.functions``  -- ``Column`` builders: tokens, text matches,
  filters, geo distance, JSON reference ids, field normalisation, stemming.
* ``seekframe.operators``  -- ``DataFrame`` transforms: reducers and
  aggregation steps, sorting and paging, scoring, postings, change folding,
  upsert/delete, drift and profiling.
* ``seekframe.sources``    -- declared source schemas, versioned search-table
  storage and the backfill cursor log.
* ``seekframe.streaming``  -- Structured Streaming jobs that keep a search
  table current from a change feed.
* ``seekframe.plans``      -- the named jobs over the marketplace tables
  (listings, members, addresses, categories, change feeds, request log).
"""

__version__ = "0.1.0"
