WITH RECURSIVE successors AS MATERIALIZED (
    SELECT from_operator AS operator_name, to_operator AS successor_name
    FROM (${operator_transfers})
    QUALIFY transfer_count >= 2
        AND 2 * transfer_count > sum(transfer_count) OVER (PARTITION BY from_operator)
),
walks AS (
    SELECT operator_name, successor_name AS reached, [operator_name] AS visited FROM successors
    UNION ALL
    SELECT w.operator_name, s.successor_name, list_append(w.visited, w.reached)
    FROM walks AS w JOIN successors AS s ON s.operator_name = w.reached
    WHERE NOT list_contains(w.visited, w.reached)
),
ends AS (
    SELECT operator_name, reached AS final_name, len(visited) AS hops
    FROM walks
    WHERE reached NOT IN (SELECT operator_name FROM successors)
)
SELECT * FROM successors LEFT JOIN ends USING (operator_name)
