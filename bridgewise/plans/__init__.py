"""Jobs and reports over the rating tables.

Every public function named after a job takes ``(spark, base_dir)``, where
``base_dir`` holds the tables as ``<name>.parquet``, and returns a DataFrame.
Jobs that write output take the output folder as a further argument; their
``(spark, base_dir)`` form writes under the session's checkpoint folder.
"""
