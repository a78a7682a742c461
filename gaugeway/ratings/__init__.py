"""Movie ratings: ingestion of a rating site's export, reports, and a recommender."""
