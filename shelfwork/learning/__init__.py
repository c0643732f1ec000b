"""Models that impute missing values in the tables. Training and scoring use Spark aggregations and joins."""
