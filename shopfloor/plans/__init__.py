"""Jobs taking ``(spark, source_dir)`` and returning a DataFrame."""
