-- with: latest_clusters
SELECT m.cluster_id, coalesce(n.plain, m.cluster_name) AS cluster_name, coalesce(u.plain, m.creator_user_name) AS creator_user_name
FROM (
  SELECT c.cluster_id,
         coalesce(nullif(n.masked, ''), c.cluster_name) AS cluster_name,
         coalesce(nullif(u.masked, ''), c.creator_user_name) AS creator_user_name
  FROM latest_clusters c
  LEFT JOIN (SELECT plain, arg_min(masked, ord) AS masked FROM mask_rules GROUP BY plain) n ON n.plain = c.cluster_name
  LEFT JOIN (SELECT plain, arg_min(masked, ord) AS masked FROM mask_rules GROUP BY plain) u ON u.plain = c.creator_user_name
) m
LEFT JOIN (SELECT masked, arg_min(plain, ord) AS plain FROM mask_rules WHERE masked <> '' GROUP BY masked) n ON n.masked = m.cluster_name
LEFT JOIN (SELECT masked, arg_min(plain, ord) AS plain FROM mask_rules WHERE masked <> '' GROUP BY masked) u ON u.masked = m.creator_user_name
