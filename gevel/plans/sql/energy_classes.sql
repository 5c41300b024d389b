-- The energy classes, most efficient first.
SELECT unnest(labels) AS label, generate_subscripts(labels, 1)::INTEGER AS label_rank
FROM (SELECT ['a++++', 'a+++', 'a++', 'a+', 'a', 'b', 'c', 'd', 'e', 'f', 'g'] AS labels)
