"""Jobs: operators wired to table locations.

Each public function takes ``(spark, data_dir)``, reads the stored tables below
``data_dir`` and returns the job's result as a DataFrame.
"""
