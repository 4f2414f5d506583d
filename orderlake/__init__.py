"""orderlake: a nightly order pipeline (bronze, silver, gold) and its reports, on Spark.

Start with :mod:`orderlake.jobs` for runnable jobs, :mod:`orderlake.plans` for the
stored layers and the nightly refresh, and :mod:`orderlake.operators` for the
DataFrame functions they are built from.
"""
