-- with: inferred_clusters
SELECT * FROM inferred_clusters
