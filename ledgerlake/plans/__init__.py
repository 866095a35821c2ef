"""End-to-end jobs of ``(spark, data_dir)`` that read the feeds and write the outputs."""
