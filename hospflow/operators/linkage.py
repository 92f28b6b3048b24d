"""Linking admissions into persons (record linkage by connected components).

Two admissions belong to the same person when they share birth date, sex
and postal code, or birth date, sex and municipality of residence; persons
are the connected groups under repeated linking.  Admissions that agree in
all these columns have the same keys, so their smallest admission number
stands for them.  Nor is the graph of these built pair by pair: each is
linked to the smallest of its key, if that is another.  The groups then come
from ``components.connected_components``, in rounds that grow with the
logarithm of the longest chain.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hospflow.operators.components import connected_components

LINK_KEYS = (("NASC", "SEXO", "CEP"), ("NASC", "SEXO", "MUNIC_RES"))


def memberships(admissions: DataFrame, link_keys=LINK_KEYS) -> DataFrame:
    """Distinct (N_AIH, key) pairs; a key is the rule's index and its values, all non-NULL."""
    parts = []
    for i, cols in enumerate(link_keys):
        key = F.struct(F.lit(i).alias("rule"), *[F.col(c).cast("string").alias(f"v{j}") for j, c in enumerate(cols)])
        complete = F.lit(True)
        for c in cols:
            complete = complete & F.col(c).isNotNull()
        parts.append(admissions.where(complete).select("N_AIH", key.alias("key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def link_persons(admissions: DataFrame) -> DataFrame:
    """Per distinct N_AIH: ``person_id`` (smallest N_AIH of its group) and ``admissions`` (group size).

    ``admissions`` needs N_AIH and the link columns; rows whose N_AIH is NULL
    or empty take no part.  The session needs a checkpoint folder.
    """
    columns = list(dict.fromkeys(c for cols in LINK_KEYS for c in cols))
    linkable = reduce(or_, [reduce(and_, [F.col(c).isNotNull() for c in cols]) for cols in LINK_KEYS])
    valid = (admissions.where(F.col("N_AIH").isNotNull() & (F.col("N_AIH") != ""))
             .select("N_AIH", F.when(linkable, F.struct(*columns)).alias("alike")))
    alike = valid.where(F.col("alike").isNotNull())
    groups = alike.groupBy("alike").agg(F.min("N_AIH").alias("first")).checkpoint()
    placed = (alike.join(groups, "alike").select("N_AIH", "first")
              .unionByName(valid.where(F.col("alike").isNull()).select("N_AIH", F.col("N_AIH").alias("first"))))
    numbers = placed.groupBy("N_AIH").agg(F.min("first").alias("first"), F.max("first").alias("last")).checkpoint()

    members = memberships(groups.select(F.col("first").alias("N_AIH"), "alike.*"))
    smallest = members.groupBy("key").agg(F.min("N_AIH").alias("first"))
    links = members.join(smallest, "key").select("N_AIH", "first")
    several = numbers.where("first != last")
    if not several.isEmpty():  # numbers whose rows differ in the link columns hold their groups together
        links = links.unionByName(placed.withColumnRenamed("first", "other").join(several, "N_AIH")
                                  .select(F.col("other").alias("N_AIH"), "first"))
    roots = connected_components(links.where("N_AIH != first").distinct().checkpoint(), "N_AIH", "first")
    labels = (numbers.select("N_AIH", F.col("first").alias("node")).join(roots, "node", "left")
              .select("N_AIH", F.coalesce("root", "node").alias("label")).checkpoint())
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("admissions"))
    return (labels.join(sizes, "label")
            .select("N_AIH", F.col("label").alias("person_id"), "admissions"))
