-- Shapley's sum over coalitions, for each leaf and set of conditions that a row may meet.
WITH sets AS (
    SELECT DISTINCT leaf_id, unnest(range(1 << n_players)) AS members FROM {{leaf_conditions}}),
coalitions AS (
    SELECT leaf_id, members, bit_count(members)::INT AS size,
        product(if(members & bit = 0, share, 1)) AS others_share
    FROM sets JOIN {{leaf_conditions}} USING (leaf_id) GROUP BY leaf_id, members)
SELECT leaf_id, met.members AS met, feature_no,
    sum(gamma(size + 1) * gamma(n_players - size) / gamma(n_players + 1)
        * leaf_value * others_share * ((met.members & bit != 0)::INT / share - 1)) AS attribution
FROM sets met JOIN coalitions c USING (leaf_id) JOIN {{leaf_conditions}} USING (leaf_id)
WHERE c.members & met.members = c.members AND c.members & bit = 0
GROUP BY ALL
