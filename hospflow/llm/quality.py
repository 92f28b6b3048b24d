"""Reject documents whose statistics lie far from those of their peers.

Peers share language and source. Four figures describe a document: mean word length, share of symbols, variety of words and
share of repeated passages. Per group of peers the minimum covariance determinant gives a centre and a spread that junk
can't move: from two starts, the three quarters of the rows that lie closest are taken, measured anew, and taken again, and
the start with the smaller determinant wins. A document goes if its Mahalanobis distance is beyond what one in `1 / tail`
clean ones would show.

Everything is a DataFrame operation. A group is only ever aggregated, so one that holds a third of all rows costs no task
more than its share.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hospflow.llm.tables import stored
from hospflow.llm.text_statistics import text_statistics

FEATURES = ("length", "symbols", "variety", "repeats")
#: Standard deviations that are harmless in any corpus; they keep a figure that hardly varies from deciding alone.
_HARMLESS = (0.06, 0.25, 0.02, 0.12)
_CLOSEST = 0.75
_STEPS = 3
_PEERS = "peers"


def _chi_square(x: float) -> float:
    """Share of clean rows whose squared distance is at most x, for an even number of figures."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(len(FEATURES) // 2))


def _distance_of(share: float) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square(middle) < share else (low, middle)
    return high


def features(statistics: str) -> dict[str, Column]:
    """The four figures from a struct that `text_statistics` made."""
    count = {name: F.greatest(F.col(f"{statistics}.{name}"), F.lit(1)) for name in ("n_words", "n_distinct", "word_chars")}
    return {
        "length": F.log(count["word_chars"] / count["n_words"]),
        "symbols": F.log1p(100 * F.col(f"{statistics}.n_symbols") / count["word_chars"]),
        "variety": F.log(count["n_distinct"]) / F.log(count["n_words"] + 1),
        "repeats": F.col(f"{statistics}.n_repeat_words") / count["n_words"],
    }


def base_failed(statistics: str) -> Column:
    """Fewer than 20 words, or more than 30 per cent of them in repeated passages."""
    return (F.col(f"{statistics}.n_words") < 20) | (100 * F.col(f"{statistics}.n_repeat_words") > 30 * F.col(f"{statistics}.n_words"))


def _moments(rows: DataFrame, *keys: str, scale: float = 1.0) -> DataFrame:
    """Centre m_i and lower triangle l_i_j (Cholesky) of the rows' covariance, widened by what is harmless."""
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
    out = rows.groupBy(*keys).agg(
        *[F.avg(name).alias(f"m_{i}") for i, name in enumerate(FEATURES)],
        *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c_{i}_{j}") for i, j in pairs])
    return _triangle(out, scale)


def _triangle(moments: DataFrame, scale: float = 1.0) -> DataFrame:
    out = moments
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") * scale + (_HARMLESS[i] ** 2 if i == j else 0.0)
            rest = reduce(lambda total, k: total - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j), rest)
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}"))
    volume = reduce(lambda total, i: total * F.col(f"l_{i}_{i}"), range(len(FEATURES)), F.lit(1.0))
    return out.withColumn("volume", volume).drop(*[name for name in out.columns if name.startswith("c_")])


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from the centre beside it."""
    parts: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = reduce(lambda total, k: total - F.col(f"l_{i}_{k}") * parts[k], range(i), F.col(name) - F.col(f"m_{i}"))
        parts.append(rest / F.col(f"l_{i}_{i}"))
    return reduce(lambda total, part: total + part * part, parts, F.lit(0.0))


def _starts(rows: DataFrame) -> DataFrame:
    """Two first guesses per group: median and median deviation of each figure alone, and mean and covariance."""
    middle = rows.groupBy(_PEERS).agg(*[F.percentile_approx(name, 0.5, 1000).alias(f"m_{i}") for i, name in enumerate(FEATURES)])
    spread = rows.join(middle, _PEERS).groupBy(_PEERS, *middle.columns[1:]).agg(
        *[(1.4826 * F.percentile_approx(F.abs(F.col(name) - F.col(f"m_{i}")), 0.5, 1000)).alias(f"s_{i}") for i, name in enumerate(FEATURES)])
    alone = spread.select(_PEERS, *middle.columns[1:], *[(F.pow(f"s_{i}", F.lit(2)) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i in range(len(FEATURES)) for j in range(i + 1)])
    return _triangle(alone).withColumn("start", F.lit(0)).unionByName(_moments(rows, _PEERS).withColumn("start", F.lit(1)))


def fit_peers(statistics: DataFrame, *, groups: tuple[str, ...] = ("lang", "source"), column: str = "statistics", least_rows: int = 50) -> DataFrame:
    """Centre and spread for each group of peers, from rows with the group columns and a `text_statistics` struct.

    Rows that fail the base rules take no part. A group with fewer than `least_rows` rows joins the other small groups of its
    first group column (the language); if those are too few together, they join what is left over from all the others, so that
    every row has peers. Null is a group value like any.
    """
    rows = statistics.where(~base_failed(column)).select(*groups, *[value.alias(name) for name, value in features(column).items()])
    first, whole = F.struct(groups[0]), F.struct(*groups)
    sizes = rows.groupBy(whole.alias("whole")).agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("alone", F.col("n") >= least_rows).withColumn(_PEERS, F.when(F.col("alone"), F.to_json("whole", {"ignoreNullFields": "false"})).otherwise(F.to_json(F.struct(f"whole.{groups[0]}"), {"ignoreNullFields": "false"})))
    together = sizes.groupBy(_PEERS).agg(F.sum("n").alias("together"))
    peers = F.when(F.col("together") >= least_rows, F.col(_PEERS)).otherwise("left over")
    members = stored(sizes.join(together, _PEERS).select("whole", peers.alias(_PEERS)), "peer-groups")
    rows = stored(rows.withColumn("whole", whole).join(members, "whole").select(_PEERS, *FEATURES), "peer-figures")

    # Squared distances of the closest rows alone look too small; this factor makes up for it.
    edge = _distance_of(_CLOSEST)
    tight = _CLOSEST / (_CLOSEST - 2 * edge / len(FEATURES) * _density(edge))
    centres = stored(_starts(rows), "peer-centres")
    for _ in range(_STEPS):
        measured = rows.join(centres, _PEERS).select(_PEERS, "start", *FEATURES, _distance().alias("distance"))
        limit = measured.groupBy(_PEERS, "start").agg(F.percentile_approx("distance", _CLOSEST, 1000).alias("limit"))
        centres = stored(_moments(measured.join(limit, [_PEERS, "start"]).where("distance <= limit"), _PEERS, "start"), "peer-centres")
    best = centres.groupBy(_PEERS).agg(F.min(F.struct("volume", "start")).alias("best"))
    best = centres.join(best, _PEERS).where("start = best.start").drop("best", "start")
    # Measure once more over all rows that are not far out, which uses more of the clean ones.
    near = rows.join(best, _PEERS).where(_distance() <= _distance_of(0.975) * tight).select(_PEERS, *FEATURES)
    return stored(members.join(_moments(near, _PEERS), _PEERS).drop(_PEERS, "volume"), "peer-estimates")


def _density(x: float) -> float:
    """Derivative of `_chi_square`."""
    half = len(FEATURES) // 2
    return x ** (half - 1) * math.exp(-x / 2) / (2**half * math.factorial(half - 1))


def judge(rows: DataFrame, peers: DataFrame, *, groups: tuple[str, ...] = ("lang", "source"), column: str = "statistics", tail: float = 1e-7) -> DataFrame:
    """Add `base_failed`, `distance` (null without an estimate) and `kept` to rows with a `text_statistics` struct.

    A row is kept if it passes the base rules and lies within the distance that a share `tail` of clean rows exceeds, or
    if its group has no estimate. Columns with these names are replaced.
    """
    names = [name for name in rows.columns if name.lower() not in ("base_failed", "distance", "kept")]
    inner = rows.select(F.struct(*[f"`{name}`" for name in names]).alias("row"), F.struct(*groups).alias("whole"), base_failed(column).alias("base_failed"), *[value.alias(name) for name, value in features(column).items()])
    within = F.coalesce(F.col("distance") <= _distance_of(1 - tail), F.lit(True))
    return inner.join(peers, "whole", "left").select("row.*", "base_failed", _distance().alias("distance")).withColumn("kept", ~F.col("base_failed") & within)


def describe(docs: DataFrame, *columns: str, text: str = "text") -> DataFrame:
    """The named columns and `statistics`, stored, so that texts are read once."""
    return stored(docs.select(*columns, text_statistics(F.col(text)).alias("statistics")), "text-statistics")
