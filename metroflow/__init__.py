"""metroflow: Spark jobs for subway arrival feeds, delay features, models and delay-aware routing.

Every public function takes and returns DataFrames (or a SparkSession and paths), so jobs compose
into one lazy plan that Catalyst optimises and the cluster executes.
"""

__version__ = "0.1.0"
