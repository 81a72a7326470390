"""Named jobs: each takes a SparkSession and the folder of landed tables and
returns the job's result as a DataFrame (``*_job`` functions also write it)."""
