-- Every order line with features of its order, part and supplier.
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_returnflag,
       if(o_orderkey IS NULL, 'unknown', o_orderpriority) AS o_orderpriority, o_totalprice,
       if(p_partkey IS NULL, 'unknown', p_brand) AS p_brand, if(p_partkey IS NULL, 0, p_size) AS p_size, s_acctbal
FROM lineitem
LEFT JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN part ON p_partkey = l_partkey
LEFT JOIN supplier ON s_suppkey = l_suppkey
