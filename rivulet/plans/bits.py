"""Jobs over captured RFID sessions: combination XORs, bias against secrets and key recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import bits as B
from rivulet.sources.tables import read_table


def _combos(spark: SparkSession, root: str) -> DataFrame:
    return B.xor_combinations(read_table(spark, root, "tag_sessions"))


def xor_combinations(spark: SparkSession, root: str) -> DataFrame:
    return _combos(spark, root)


def _bias(spark: SparkSession, root: str):
    ones = B.ones_per_position(B.combination_limbs(read_table(spark, root, "tag_sessions")))
    secrets = read_table(spark, root, "tag_secrets")
    return ones, secrets, B.combination_bias(ones, secrets)


def combination_bias(spark: SparkSession, root: str) -> DataFrame:
    return _bias(spark, root)[2].drop("combo_no")


def best_combinations(spark: SparkSession, root: str, k: int = 9) -> DataFrame:
    return B.best_combinations(_bias(spark, root)[2], k).drop("combo_no")


def rfid_key_recovery(spark: SparkSession, root: str, k: int = 9) -> DataFrame:
    ones, secrets, bias = _bias(spark, root)
    estimates = B.majority_vote(ones, B.best_combinations(bias, k))
    return B.recovery_error(estimates, secrets)


def key_leakage_curve(spark: SparkSession, root: str, k: int = 9) -> DataFrame:
    """How fast each tag's secrets leak as more of its sessions are captured."""
    _, secrets, bias = _bias(spark, root)
    return B.leakage_curve(read_table(spark, root, "tag_sessions"), B.best_combinations(bias, k), secrets)


def rotated_messages(spark: SparkSession, root: str, column: str = "msg_a", d: int = 1) -> DataFrame:
    return B.rotated_messages(read_table(spark, root, "tag_sessions"), column, d)


# --- SQL statements of the same results (DuckDB dialect) ---

_COMBOS = B.combination_names()
_VALID = " AND ".join(f"msg_{c} IS NOT NULL AND len(msg_{c}) = 96 AND list_bool_and(list_transform(msg_{c}, lambda x: x IN (0, 1)))"
                      for c in B.LETTERS)


def _xor_sql(name: str) -> str:
    parts = [f"CAST(msg_{c}[i] AS INTEGER)" for c in name]
    acc = parts[0]
    for p in parts[1:]:
        acc = f"xor({acc}, {p})"
    return f"list_transform(range(1, 97), lambda i: CAST({acc} AS TINYINT))"


XOR_COMBINATIONS_SQL = (
    "WITH s AS (SELECT DISTINCT ON (session_id) * FROM tag_sessions), v AS (SELECT * FROM s WHERE " + _VALID + ")\n"
    + "\nUNION ALL\n".join(
        f"SELECT session_id, tag_id, {no} AS combo_no, '{name}' AS combo, {_xor_sql(name)} AS bits FROM v"
        for no, name in enumerate(_COMBOS, start=1))
)

COMBINATION_BIAS_SQL = f"""
WITH c AS ({XOR_COMBINATIONS_SQL}),
t AS (SELECT tag_id, 'k1' AS target, k1 AS secret FROM tag_secrets
      UNION ALL SELECT tag_id, 'k2', k2 FROM tag_secrets
      UNION ALL SELECT tag_id, 'id', id_bits FROM tag_secrets),
d AS (SELECT c.tag_id, t.target, c.combo, c.combo_no,
             list_sum(list_transform(range(1, 97), lambda i: CASE WHEN c.bits[i] <> t.secret[i] THEN 1 ELSE 0 END)) AS dist
      FROM c JOIN t USING (tag_id))
SELECT tag_id, target, combo, count(*) AS sessions, avg(dist) AS mean_distance, abs(avg(dist) - 48) AS bias
FROM d GROUP BY tag_id, target, combo, combo_no
"""

_BEST_CTE = f"""
c AS ({XOR_COMBINATIONS_SQL}),
t AS (SELECT tag_id, 'k1' AS target, k1 AS secret FROM tag_secrets
      UNION ALL SELECT tag_id, 'k2', k2 FROM tag_secrets
      UNION ALL SELECT tag_id, 'id', id_bits FROM tag_secrets),
d AS (SELECT c.tag_id, t.target, c.combo, c.combo_no,
             list_sum(list_transform(range(1, 97), lambda i: CASE WHEN c.bits[i] <> t.secret[i] THEN 1 ELSE 0 END)) AS dist
      FROM c JOIN t USING (tag_id)),
b AS (SELECT tag_id, target, combo, combo_no, avg(dist) AS mean_distance, abs(avg(dist) - 48) AS bias
      FROM d GROUP BY tag_id, target, combo, combo_no),
r AS (SELECT *, row_number() OVER (PARTITION BY tag_id, target ORDER BY bias DESC, combo_no) AS rank FROM b)
"""

RFID_KEY_RECOVERY_SQL = f"""
WITH {_BEST_CTE},
best AS (SELECT tag_id, target, combo_no, NOT (mean_distance < 48) AS invert FROM r WHERE rank <= 9),
v AS (SELECT best.tag_id, best.target, list_transform(c.bits, lambda x: CASE WHEN best.invert THEN 1 - x ELSE x END) AS v
      FROM c JOIN best ON c.tag_id = best.tag_id AND c.combo_no = best.combo_no),
p AS (SELECT tag_id, target, pos, count(*) AS votes, sum(v[pos]) AS ones FROM v, range(1, 97) AS g(pos)
      GROUP BY tag_id, target, pos),
e AS (SELECT tag_id, target, max(votes) AS votes,
             list(CAST(CASE WHEN 2 * ones > votes THEN 1 ELSE 0 END AS TINYINT) ORDER BY pos) AS estimate
      FROM p GROUP BY tag_id, target)
SELECT e.tag_id, e.target, e.votes, e.estimate,
       CAST(list_sum(list_transform(range(1, 97), lambda i: CASE WHEN e.estimate[i] <> t.secret[i] THEN 1 ELSE 0 END)) AS INTEGER) AS wrong_bits
FROM e JOIN t USING (tag_id, target)
"""

KEY_LEAKAGE_CURVE_SQL = f"""
WITH {_BEST_CTE},
best AS (SELECT tag_id, target, combo_no, NOT (mean_distance < 48) AS invert FROM r WHERE rank <= 9),
s AS (SELECT *, row_number() OVER (PARTITION BY tag_id ORDER BY captured_at, session_id) AS n FROM (
        SELECT DISTINCT c.session_id, c.tag_id, o.captured_at FROM c JOIN tag_sessions o USING (session_id))),
v AS (SELECT best.tag_id, best.target, s.n, c.session_id, pos, count(*) AS votes,
             sum(CASE WHEN best.invert THEN 1 - c.bits[pos] ELSE c.bits[pos] END) AS ones
      FROM c JOIN s USING (session_id) JOIN best ON c.tag_id = best.tag_id AND c.combo_no = best.combo_no,
           range(1, 97) AS g(pos) GROUP BY ALL),
a AS (SELECT tag_id, target, n, session_id, pos, sum(votes) OVER w AS votes, sum(ones) OVER w AS ones FROM v
      WINDOW w AS (PARTITION BY tag_id, target, pos ORDER BY n))
SELECT a.tag_id, a.target, n, session_id, CAST(max(votes) AS BIGINT) AS votes,
       CAST(count(*) FILTER (WHERE (2 * ones > votes) <> (t.secret[pos] = 1)) AS INTEGER) AS wrong_bits
FROM a JOIN t USING (tag_id, target) GROUP BY a.tag_id, a.target, n, session_id
"""

BEST_COMBINATIONS_SQL = f"""
WITH c AS ({XOR_COMBINATIONS_SQL}),
t AS (SELECT tag_id, 'k1' AS target, k1 AS secret FROM tag_secrets
      UNION ALL SELECT tag_id, 'k2', k2 FROM tag_secrets
      UNION ALL SELECT tag_id, 'id', id_bits FROM tag_secrets),
d AS (SELECT c.tag_id, t.target, c.combo, c.combo_no,
             list_sum(list_transform(range(1, 97), lambda i: CASE WHEN c.bits[i] <> t.secret[i] THEN 1 ELSE 0 END)) AS dist
      FROM c JOIN t USING (tag_id)),
b AS (SELECT tag_id, target, combo, combo_no, avg(dist) AS mean_distance, abs(avg(dist) - 48) AS bias
      FROM d GROUP BY tag_id, target, combo, combo_no),
r AS (SELECT *, row_number() OVER (PARTITION BY tag_id, target ORDER BY bias DESC, combo_no) AS rank FROM b)
SELECT tag_id, target, CAST(rank AS INTEGER) AS rank, combo, bias, NOT (mean_distance < 48) AS invert FROM r WHERE rank <= 9
"""

ROTATED_MESSAGES_SQL = (
    "WITH s AS (SELECT DISTINCT ON (session_id) * FROM tag_sessions), v AS (SELECT * FROM s WHERE " + _VALID + ")\n"
    "SELECT session_id, list_transform(range(0, 96), lambda i: msg_a[((i + 1) % 96) + 1]) AS rotated FROM v"
)
