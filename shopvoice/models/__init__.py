"""Text-generation models and batched, fault-tolerant inference on Spark."""
