"""corvid: analytics jobs over comments, page views, weather, web logs, link
graphs, a retail star schema, point streams and colour / temperature models,
written as Spark DataFrame, SQL, Structured Streaming and Spark ML code.

Layout:

* ``corvid.sources``   readers and writers for tables, text, CSV and JSON lines,
  keyed stores and catalog tables.
* ``corvid.functions`` column expressions: tokenizers, log parsing, colour
  spaces, JSON fields, point messages.
* ``corvid.operators`` reusable DataFrame operators: top rows per group,
  exact medians, membership flags, previous-day joins, correlation,
  breadth-first search.
* ``corvid.plans``     the end-to-end jobs, each as a DataFrame function plus a
  ``run_*`` function that reads a folder of Parquet tables.
* ``corvid.streaming`` Structured Streaming versions of the stateful jobs.
"""

__version__ = "0.1.0"
