"""aviary: bird-recording analytics on Spark.

Cleans machine-identified bird recordings, places them on the national
10 km grid, compares them with the breeding-bird atlas and produces the
statistics, seasonality, density and species-map tables, all as lazy
Spark DataFrame plans.

Layout:
  sources    readers and writers for the raw files and prepared tables
  functions  column expressions (dates, slugs, projection, hexagons)
  operators  DataFrame -> DataFrame building blocks
  plans      whole jobs of the form (spark, data_dir) -> DataFrame
  streaming  incremental versions of the preparation and atlas jobs
"""

__all__ = ["settings"]
