"""End-to-end jobs that transform input tables into a result.

Every public function of ``books``, ``movies``, ``search``, ``mail``, ``news``, ``streams``,
``profiling`` and ``stages`` is called as ``job(spark, data, **options)`` and returns a DataFrame.
See :class:`lexmill.plans.job.Job` for ``data`` and the ``output`` option.

Each module has a companion ``*_sql`` module of DuckDB reference queries, which define the exact
results that the tests expect from the jobs.
"""
