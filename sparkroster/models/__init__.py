"""Models trained on the clean employee records, using Spark ML or plain aggregations."""
