-- with: listed_clusters
SELECT * FROM listed_clusters
