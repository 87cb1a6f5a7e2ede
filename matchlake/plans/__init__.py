"""Jobs over tables on disk: each public function takes a SparkSession and the
folder holding the input Parquet tables and returns a DataFrame."""
