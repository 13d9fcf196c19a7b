"""Batch jobs that read landed tables and write datasets or outboxes.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the landed tables. Jobs that write
output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
