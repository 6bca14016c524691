"""Models trained with Spark ML on the bank's historical data."""
