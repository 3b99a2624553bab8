-- Every order line with its supplier's nation and region, null where there is no match.
SELECT l_orderkey, l_linenumber, l_suppkey, n_name AS nation, r_name AS region
FROM lineitem
LEFT JOIN supplier ON s_suppkey = l_suppkey
LEFT JOIN nation ON n_nationkey = s_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
