-- For each node of the undirected `links(a, b)`, the smallest node that it reaches.
WITH RECURSIVE edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(node, other) AS (
    SELECT a, a FROM edges
    UNION
    SELECT b, other FROM reached JOIN edges ON a = node WHERE other < b
)
SELECT node, min(other) AS component FROM reached GROUP BY node
