"""Census jobs, from raw file ingestion to tuned classifiers that predict annual income above 50,000."""
