"""The named jobs.  Each public job is a function of ``(spark, base_dir)``
that reads the stored feed tables under ``base_dir`` and returns its result
as a DataFrame; jobs that also write files take an optional ``output``
folder (a fresh folder under the session's checkpoint root otherwise).
"""
