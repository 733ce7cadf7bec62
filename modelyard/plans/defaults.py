"""Default arguments for the entry points, targeting a shop's repeat-purchase workspace."""

PROJECT = "Basket Recommender"
LOOKUP = "repeat purchase inputs"
EXPERIMENT = "/Teams/basket/ranker"
GIT_HOST = "git.example.com"

# Schema used to resolve unqualified table names in stored SQL, and the tables it contains.
SOURCE_SCHEMA = "spark_catalog.shop"
SOURCE_TABLES = ("customer_features", "observations")

LOOKUP_KEY = "customer_id"
SPLIT_KEY = "observation_id"
EVAL_PERCENTAGE = 20.0
SPLIT_SEED = 0
TRAIN_BEFORE = "2025-06-01"
