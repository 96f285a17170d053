-- with: latest_clusters
SELECT c.cluster_id,
       coalesce(nullif(n.masked, ''), c.cluster_name) AS cluster_name,
       coalesce(nullif(u.masked, ''), c.creator_user_name) AS creator_user_name
FROM latest_clusters c
LEFT JOIN (SELECT plain, arg_min(masked, ord) AS masked FROM mask_rules GROUP BY plain) n ON n.plain = c.cluster_name
LEFT JOIN (SELECT plain, arg_min(masked, ord) AS masked FROM mask_rules GROUP BY plain) u ON u.plain = c.creator_user_name
