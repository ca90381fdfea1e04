"""Models trained on the run log and the mapping. Training and inference both run on Spark."""
