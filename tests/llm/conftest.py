"""The Spark session of the other tests serves these too."""
