SELECT * FROM listed_clusters UNION ALL SELECT * FROM inferred_clusters
