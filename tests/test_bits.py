import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from rivulet.operators import bits as B
from rivulet.plans import bits as P


@pytest.mark.parametrize("job,sql", [
    (P.xor_combinations, P.XOR_COMBINATIONS_SQL),
    (P.combination_bias, P.COMBINATION_BIAS_SQL),
    (P.best_combinations, P.BEST_COMBINATIONS_SQL),
    (P.rfid_key_recovery, P.RFID_KEY_RECOVERY_SQL),
    (P.rotated_messages, P.ROTATED_MESSAGES_SQL),
])
def test_against_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_combination_order():
    names = B.combination_names()
    assert len(names) == 31 and names[:7] == ["a", "b", "d", "e", "f", "ab", "ad"] and names[-1] == "abdef"


def test_rotation_round_trip(spark, root):
    from rivulet.sources.tables import read_table
    s = read_table(spark, root, "tag_sessions")
    there = B.rotated_messages(s, "msg_b", 5).withColumnRenamed("rotated", "msg_b")
    back = B.rotated_messages(there.join(s.drop("msg_b"), "session_id"), "msg_b", -5)
    orig = B.valid_sessions(s).select("session_id", F.col("msg_b").alias("rotated"))
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_planted_secret_is_recovered(spark):
    # Made-up sessions: msg_a XOR msg_b equals the secret k1 with 10% noise, other messages random.
    rng = random.Random(7)
    secret = [rng.randint(0, 1) for _ in range(96)]
    rows = []
    for sid in range(200):
        a = [rng.randint(0, 1) for _ in range(96)]
        b = [x ^ s ^ (1 if rng.random() < 0.1 else 0) for x, s in zip(a, secret)]
        others = [[rng.randint(0, 1) for _ in range(96)] for _ in range(3)]
        rows.append((sid, 1, "r", a, b, *others))
    rows.append((999, 1, "r", [0] * 95, [0] * 96, [0] * 96, [0] * 96, [0] * 96))  # one bit short
    sessions = spark.createDataFrame(
        rows, "session_id long, tag_id long, reader_id string, msg_a array<tinyint>, msg_b array<tinyint>, "
              "msg_d array<tinyint>, msg_e array<tinyint>, msg_f array<tinyint>")
    secrets = spark.createDataFrame([(1, secret, [1 - x for x in secret], [0] * 96)],
                                    "tag_id long, k1 array<tinyint>, k2 array<tinyint>, id_bits array<tinyint>")
    ones = B.ones_per_position(B.combination_limbs(sessions))
    bias = B.combination_bias(ones, secrets)
    best = B.best_combinations(bias, 1)
    top = {r.target: (r.combo, r.invert) for r in best.collect()}
    assert top["k1"] == ("ab", False) and top["k2"] == ("ab", True)
    est = {r.target: r for r in B.recovery_error(B.majority_vote(ones, best), secrets).collect()}
    assert est["k1"].wrong_bits == 0 and est["k2"].wrong_bits == 0 and est["k1"].votes == 200


def test_limbs_round_trip(spark):
    import random
    from rivulet.functions.bits import pack_limbs, unpack_limbs
    rng = random.Random(5)
    rows = [([rng.randint(0, 1) for _ in range(96)],) for _ in range(50)] + [([1] * 96,), ([0] * 96,)]
    df = spark.createDataFrame(rows, "b array<tinyint>")
    hi, lo = pack_limbs(df.b)
    back = df.select("b", unpack_limbs(hi, lo).alias("r")).collect()
    assert all(list(r.b) == list(r.r) for r in back)


def test_leakage_curve_against_sql(spark, root, duck):
    assert_same(P.key_leakage_curve(spark, root), duck, P.KEY_LEAKAGE_CURVE_SQL)
