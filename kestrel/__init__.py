"""kestrel: batch and streaming analytics jobs written as Spark DataFrame plans.

The library covers four families of work over raw delivered data:

* weather station statistics (per-station and per-year TMIN/TMAX means,
  year-ordered series, quality reports, incremental upserts);
* token counting over text lines (exact, top-k and sketch-based);
* link analysis over a page dump (link graph, PageRank variants, top pages);
* bagged binary classification (balancing, bootstrap resampling, member
  training, majority vote, evaluation and scoring).

Every operator is a function from DataFrames to DataFrames (or models); the
``plans`` package wires them into whole jobs that read a folder of tables.
"""

__version__ = "0.1.0"
