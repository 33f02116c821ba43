-- The objects that every pattern matches and wins.
SELECT f.priority, feed_name, count(object_key) AS matched_count,
       count(*) FILTER (o.priority = f.priority) AS won_count,
       coalesce(list(DISTINCT o.priority ORDER BY o.priority) FILTER (o.priority <> f.priority), []) AS shadowed_by
FROM feeds f LEFT JOIN {{objects/routed_objects}} o ON o.object_key GLOB f.key_pattern
GROUP BY ALL
