"""Bit-level leakage audit of captured RFID authentication sessions.

For each tag, the XOR of every combination of a session's five messages
is compared with the tag's secrets. A combination whose mean Hamming
distance to a secret sits far from chance (half the width) leaks it, and
a majority vote over the most biased combinations estimates the secret.

All statistics are built from one aggregation: per (tag, combination),
the number of sessions and the count of ones at every bit position. Mean
distances and votes follow from those counts, so no per-session row is
ever compared with a secret.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.bits import hamming, limb_bit, pack_limbs, rotate_left, unpack_limbs
from rivulet.operators.general import drop_copies

WIDTH = 96
LETTERS = ["a", "b", "d", "e", "f"]
TARGETS = {"k1": "k1", "k2": "k2", "id": "id_bits"}


def combination_names(letters=LETTERS) -> list[str]:
    """Non-empty combinations ordered by size, then alphabetically: 'a', ..., 'ab', ..., 'abdef'."""
    return ["".join(c) for n in range(1, len(letters) + 1) for c in combinations(letters, n)]


def _valid(col, width: int):
    return (col.isNotNull() & (F.size(col) == F.lit(width))
            & (F.array_min(col) >= F.lit(0)) & (F.array_max(col) <= F.lit(1)))


def valid_sessions(sessions: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per session id whose five messages are present and exactly ``width`` bits of 0/1."""
    ok = None
    for letter in LETTERS:
        cond = _valid(F.col(f"msg_{letter}"), width)
        ok = cond if ok is None else ok & cond
    return drop_copies(sessions, ["session_id"]).filter(ok)


def combination_limbs(sessions: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per valid session and combination: the XOR as two 48-bit limbs (``hi``, ``lo``).

    Each message is packed once; a combination is then a XOR of BIGINTs.
    """
    packed = valid_sessions(sessions, width)
    for c in LETTERS:
        hi, lo = pack_limbs(F.col(f"msg_{c}"), width)
        packed = packed.withColumn(f"_h{c}", hi).withColumn(f"_l{c}", lo)
    items = []
    for no, name in enumerate(combination_names(), start=1):
        hi, lo = F.col(f"_h{name[0]}"), F.col(f"_l{name[0]}")
        for c in name[1:]:
            hi, lo = hi.bitwiseXOR(F.col(f"_h{c}")), lo.bitwiseXOR(F.col(f"_l{c}"))
        items.append(F.struct(F.lit(no).alias("combo_no"), F.lit(name).alias("combo"), hi.alias("hi"), lo.alias("lo")))
    return packed.select("session_id", "tag_id", F.inline(F.array(*items)))


def xor_combinations(sessions: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per valid session, the XOR of each of the 31 message combinations, numbered 1 to 31."""
    limbs = combination_limbs(sessions, width)
    return limbs.select("session_id", "tag_id", "combo_no", "combo",
                        unpack_limbs(F.col("hi"), F.col("lo"), width).alias("bits"))


def ones_per_position(limbs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per (tag, combination): sessions and the number of ones at each bit position.

    One hash aggregate with ``width`` sums of shifted limb bits, combined
    map-side, so a tag with a huge share of sessions still reduces in parallel.
    """
    sums = [F.sum(limb_bit(F.col("hi"), F.col("lo"), i)).alias(f"_p{i}") for i in range(width)]
    agg = limbs.groupBy("tag_id", "combo_no", "combo").agg(F.count(F.lit(1)).alias("sessions"), *sums)
    return agg.select("tag_id", "combo_no", "combo", "sessions",
                      F.array(*[F.col(f"_p{i}") for i in range(width)]).alias("ones"))


def _targets(secrets: DataFrame) -> DataFrame:
    items = [F.struct(F.lit(name).alias("target"), F.col(col).alias("secret")) for name, col in TARGETS.items()]
    return secrets.select("tag_id", F.inline(F.array(*items)))


def combination_bias(ones: DataFrame, secrets: DataFrame, width: int = WIDTH) -> DataFrame:
    """Mean Hamming distance of each combination to each secret, and its distance from chance.

    At a position where the secret is 0 every one is a difference, where it
    is 1 every zero is: distance sum = Σ (secret ? sessions - ones : ones).
    """
    joined = ones.join(_targets(secrets), "tag_id")
    diff = F.aggregate(
        F.arrays_zip(F.col("ones").alias("o"), F.col("secret").alias("s")), F.lit(0).cast("long"),
        lambda acc, p: acc + F.when(p["s"] == 1, F.col("sessions") - p["o"]).otherwise(p["o"]))
    mean = diff.cast("double") / F.col("sessions")
    return joined.select("tag_id", "target", "combo_no", "combo", "sessions",
                         mean.alias("mean_distance"),
                         F.abs(mean - F.lit(width / 2)).alias("bias"))


def best_combinations(bias: DataFrame, k: int = 9, width: int = WIDTH) -> DataFrame:
    """The k most biased combinations per (tag, target); ties to the lower combination number."""
    w = Window.partitionBy("tag_id", "target").orderBy(F.col("bias").desc(), F.col("combo_no").asc())
    ranked = bias.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("tag_id", "target", F.col("rank").cast("int").alias("rank"), "combo_no", "combo", "bias",
                         (~(F.col("mean_distance") < F.lit(width / 2))).alias("invert"))


def majority_vote(ones: DataFrame, best: DataFrame, width: int = WIDTH) -> DataFrame:
    """Estimate each secret: every session votes once per chosen combination, inverted where marked.

    Ones among the votes at a position = Σ over chosen combinations of
    (invert ? sessions - ones : ones); the estimate is 1 only above half.
    """
    chosen = best.select("tag_id", "target", "combo_no", "invert").join(ones, ["tag_id", "combo_no"])
    per_combo = F.transform("ones", lambda o: F.when(F.col("invert"), F.col("sessions") - o).otherwise(o))
    chosen = chosen.select("tag_id", "target", "sessions", per_combo.alias("v"))
    sums = [F.sum(F.col("v")[i]).alias(f"_v{i}") for i in range(width)]
    agg = chosen.groupBy("tag_id", "target").agg(F.sum("sessions").alias("votes"), *sums)
    estimate = F.array(*[F.when(F.col(f"_v{i}") * 2 > F.col("votes"), 1).otherwise(0).cast("tinyint")
                         for i in range(width)])
    return agg.select("tag_id", "target", "votes", estimate.alias("estimate"))


def recovery_error(estimates: DataFrame, secrets: DataFrame) -> DataFrame:
    """Wrong bits of each estimate against the true secret (chance is half the width)."""
    joined = estimates.join(_targets(secrets), ["tag_id", "target"])
    wrong = hamming(F.col("estimate"), F.col("secret"))
    return joined.select("tag_id", "target", "votes", "estimate", wrong.alias("wrong_bits"))


def leakage_curve(sessions: DataFrame, best: DataFrame, secrets: DataFrame, width: int = WIDTH) -> DataFrame:
    """Wrong bits of the majority vote after each further session of a tag, in order of capture.

    A session's votes are summed over the chosen combinations first; running
    sums per tag and secret then give the vote after every session.
    """
    captured = drop_copies(sessions, ["session_id"]).select("session_id", "captured_at")
    chosen = combination_limbs(sessions, width).join(best.select("tag_id", "target", "combo_no", "invert"),
                                                     ["tag_id", "combo_no"])
    ones = [F.sum(limb_bit(F.col("hi"), F.col("lo"), i).bitwiseXOR(F.col("invert").cast("long"))).alias(f"_p{i}")
            for i in range(width)]
    cast = chosen.groupBy("tag_id", "target", "session_id").agg(F.count(F.lit(1)).alias("_votes"), *ones)
    so_far = (Window.partitionBy("tag_id", "target").orderBy("captured_at", "session_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    votes = cast.join(captured, "session_id").select(
        "tag_id", "target", "session_id", F.count(F.lit(1)).over(so_far).alias("n"),
        F.sum("_votes").over(so_far).alias("votes"),
        F.array(*[F.sum(f"_p{i}").over(so_far) for i in range(width)]).alias("ones"))
    estimate = F.transform("ones", lambda o: (o * 2 > F.col("votes")).cast("tinyint"))
    return votes.join(_targets(secrets), ["tag_id", "target"]).select(
        "tag_id", "target", "n", "session_id", "votes", hamming(estimate, F.col("secret")).alias("wrong_bits"))


def rotated_messages(sessions: DataFrame, column: str = "msg_a", d: int = 1, width: int = WIDTH) -> DataFrame:
    return valid_sessions(sessions, width).select("session_id", rotate_left(F.col(column), d, width).alias("rotated"))
