"""Ready-made jobs over a folder of landed tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that
write (the store, the topic, a model) do so under the session's working
folder (``spark.checkpoint.dir``).
"""
