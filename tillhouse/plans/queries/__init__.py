"""Batch job entry points that run on a dataset folder. Each function takes ``(spark, data_dir)``.

Jobs write to a new warehouse or landing zone under ``spark.checkpoint.dir``, never to the dataset.
"""
