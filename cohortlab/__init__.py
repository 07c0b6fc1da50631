"""cohortlab: experiment analytics and grouped statistics on Spark DataFrames.

The package is organised by layer:

* ``sources``   -- reading partitioned inputs and writing replaceable tables;
* ``functions`` -- Column expressions (version gates, property lookups, tail
  probabilities, result interpreters);
* ``operators`` -- reusable DataFrame-to-DataFrame building blocks (distinct
  metrics, funnels, histograms, box statistics, t-tests);
* ``models``    -- least squares and mixed models whose passes over the rows are
  Spark aggregates;
* ``plans``     -- the named jobs of the wait-page price test, the wearable
  customer study, the field trial and the many-group tests;
* ``streaming`` -- Structured Streaming forms of event staging and funnel counts.
"""

__version__ = "0.1.0"
