"""equilake: equity screening, valuation, price and macro series jobs on Spark.

Every public operator takes DataFrames (or a SparkSession and a folder of landed
tables) and returns a DataFrame. Nothing collects data rows to the Spark driver;
work is expressed with the DataFrame API so Catalyst prunes columns, pushes
filters into Parquet scans and picks join strategies, and adaptive execution
coalesces or splits shuffle partitions at run time.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
