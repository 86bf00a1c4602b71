-- Comparisons, three-valued logic and 64-bit bit operations on (seq, table_id).
SELECT seq, table_id = 101 AS eq, seq < 1000 AS lt, (table_id = 101) AND (seq < 1000) AS both,
       (table_id = 101) OR (seq < 1000) AS either, NOT ((table_id = 101) OR (seq < 1000)) AS neither,
       seq & 255 AS band, seq | 1 AS bor, xor(seq, table_id) AS bxor, ~seq AS bnot, seq << 3 AS shl, seq >> 2 AS shr,
       CASE WHEN seq >= 0 THEN seq >> 2 ELSE (seq >> 2) & 4611686018427387903 END AS ushr
FROM change_events
