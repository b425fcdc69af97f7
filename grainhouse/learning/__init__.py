"""ML models trained on the warehouse's cumulative tables, with feature engineering and scoring in Spark."""
