"""Entry points: one function of ``(spark, folder)`` per job, plus multi-step reports."""
