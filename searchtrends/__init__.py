"""Search-trend analytics on Spark.

Finds which search strings in a shop's click log gain or lose interest
fastest: search strings are normalized into keys, each key's searches
become a series of hit rates, a least-squares line is fitted per key and
the steepest rising and falling keys are ranked and explained.

Subpackages:

* ``functions``  -- column expressions (normalization, time parsing, wording);
* ``sources``    -- readers of click tables and landed log lines, and writers;
* ``operators``  -- series, trend, gap, report and activity operators;
* ``plans``      -- complete jobs taking a session and a table folder;
* ``streaming``  -- incremental and streaming variants of the jobs.
"""
