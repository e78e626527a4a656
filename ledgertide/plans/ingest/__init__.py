"""Transaction ingestion from the topic and files into tables, and republishing to the topic."""
