"""Iterative graph algorithms as DataFrame joins and aggregates.

Both algorithms keep the edge list partitioned by its source and iterate a
small per-node table against it: one join and one aggregate per round, with
partial aggregation before every shuffle.  Each round's node table is
written with ``checkpoint()`` to the session's checkpoint folder, which cuts
the lineage (a lost executor recomputes one round, not all of them) and
gives the convergence test a materialized input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weighted_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_rounds: int = 500,
) -> DataFrame:
    """PageRank of an undirected weighted graph ``(a, b, weight)`` with ``a != b``.

    Returns ``(node, rank_value, degree)`` with ranks summing to 1, the fixed
    point of ``r = b + M r`` where ``b = (1 - d) / N`` and
    ``(M r)(v) = d * sum_u r(u) * w(u, v) / W(u)``.  On an undirected graph
    ``M`` is similar to a symmetric matrix, so its eigenvalues are real and in
    ``[-d, d]``; Chebyshev acceleration of the plain iteration then shrinks
    the error by about ``(1 - sqrt(1 - d^2)) / d`` (0.56 for 0.85) per round
    instead of ``d``.  Rounds stop when the residual ``|b + M r - r|`` is
    below ``tolerance`` of every rank, which bounds the relative error by
    about ``tolerance / (1 - d)``.  Every node has an edge, so no rank mass
    leaks.  Each round is checkpointed, which cuts the lineage and is cheaper
    here than caching.
    """
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "weight")
    )
    totals = both.groupBy("src").agg(F.sum("weight").alias("_total"), F.count(F.lit(1)).alias("degree")).checkpoint()
    links = (
        both.join(totals, "src")
        .select("src", "dst", (F.col("weight").cast("double") / F.col("_total")).alias("share"))
        .repartition("src")
        .checkpoint()
    )
    stats = totals.agg(F.count(F.lit(1)).alias("n"), F.sum("_total").alias("w")).first()
    n, weight_sum = stats["n"], stats["w"]
    degrees = totals.select(F.col("src").alias("node"), "degree")
    if n == 0:
        return degrees.select("node", F.lit(0.0).alias("rank_value"), "degree")
    teleport = (1.0 - damping) / n
    # First guess: the random walk's stationary distribution W(u) / sum W, mixed with uniform.
    start = F.lit(teleport) + F.lit(damping) * F.col("_total") / F.lit(float(weight_sum))
    state = totals.select(F.col("src").alias("node"), start.alias("x"), start.alias("x_prev")).checkpoint()
    omega = 1.0
    for round_no in range(1, max_rounds + 1):
        flow = (
            links.join(state.select(F.col("node").alias("src"), "x"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("x") * F.col("share")).alias("_in"))
        )
        step = flow.join(state, "node").select(
            "node",
            "x",
            "x_prev",
            (F.lit(teleport) + F.lit(damping) * F.col("_in")).alias("y"),
        )
        omega = _chebyshev_weight(round_no, damping, omega)
        nxt = step.select(
            "node",
            "y",
            (F.lit(omega) * (F.col("y") - F.col("x_prev")) + F.col("x_prev")).alias("x_next"),
            "x",
            (F.abs(F.col("y") - F.col("x")) / F.col("x")).alias("_residual"),
        )
        nxt = nxt.checkpoint()
        worst = nxt.agg(F.max("_residual")).first()[0]
        if worst is None or worst <= tolerance:
            return nxt.select("node", F.col("y").alias("rank_value")).join(degrees, "node")
        state = nxt.select("node", F.col("x_next").alias("x"), F.col("x").alias("x_prev"))
    raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")


def _chebyshev_weight(round_no: int, damping: float, previous: float) -> float:
    """Weight of round ``round_no`` in Chebyshev acceleration for a spectrum in ``[-damping, damping]``."""
    if round_no == 1:
        return 1.0
    if round_no == 2:
        return 2.0 / (2.0 - damping * damping)
    return 1.0 / (1.0 - damping * damping * previous / 4.0)


def _salts(count: Column, chunk: int) -> Column:
    """How many pieces a key with ``count`` rows is split into: one per ``chunk`` rows."""
    return F.greatest(F.lit(1), F.ceil(count / F.lit(chunk))).cast("int")


def _spread(df: DataFrame, pieces: str, salt: str) -> DataFrame:
    """``df`` repeated once per salt ``0 .. pieces - 1``."""
    return df.withColumn(salt, F.explode(F.sequence(F.lit(0), F.col(pieces) - 1))).drop(pieces)


def group_pagerank(
    memberships: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_rounds: int = 500,
    chunk: int = 1000,
) -> DataFrame:
    """PageRank of the graph linking two nodes by the number of groups holding both.

    ``memberships`` holds distinct ``(group, node)`` rows.  The weight of an
    edge is ``w(u, v) = sum_g X[g, u] X[g, v]`` for ``u != v``, so the walk
    step never needs the edges: with ``s(u) = r(u) / W(u)``,

        sum_u s(u) w(u, v) = sum_{g holding v} S(g) - s(v) * G(v),

    where ``S(g)`` sums ``s`` over the group and ``G(v)`` counts the groups
    holding ``v``.  A round is two aggregations over the memberships (nodes to
    groups, groups to nodes), so its cost follows the memberships, not the
    square of any group.  Only groups with two or more nodes count; ``W(u)``
    is ``sum_g (size(g) - 1)``.

    Large groups and nodes are salted: a group's memberships are spread over
    one partition key per ``chunk`` members and its sum is repeated once per
    key (likewise for a node's groups), so a group holding a third of all rows
    is processed by many tasks.  Both copies of the memberships are
    partitioned once and checkpointed, and each round's state is
    checkpointed, which cuts the lineage.  The same Chebyshev acceleration and
    stopping rule as :func:`weighted_pagerank` apply.  Returns ``(node,
    rank_value)``.
    """
    sizes = memberships.groupBy("group").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > 1)
    rows = memberships.join(sizes, "group")
    node_stats = rows.groupBy("node").agg(
        F.sum(F.col("_size") - 1).alias("_total"), F.count(F.lit(1)).alias("_groups")
    ).withColumn("_node_pieces", _salts(F.col("_groups"), chunk))
    salted = rows.join(node_stats.select("node", "_node_pieces"), "node").select(
        "group",
        "node",
        F.pmod(F.xxhash64("node"), _salts(F.col("_size"), chunk)).cast("int").alias("_group_salt"),
        F.pmod(F.xxhash64("group"), F.col("_node_pieces")).cast("int").alias("_node_salt"),
    )
    by_node = salted.repartition("node", "_node_salt").checkpoint()
    by_group = salted.repartition("group", "_group_salt").checkpoint()
    group_pieces = sizes.select("group", _salts(F.col("_size"), chunk).alias("_group_pieces")).checkpoint()
    stats = node_stats.agg(F.count(F.lit(1)).alias("n"), F.sum("_total").alias("w")).first()
    n, weight_sum = stats["n"], stats["w"]
    if n == 0:
        return node_stats.select("node", F.lit(0.0).alias("rank_value"))
    teleport = (1.0 - damping) / n
    start = F.lit(teleport) + F.lit(damping) * F.col("_total") / F.lit(float(weight_sum))
    state = node_stats.select("node", "_total", "_groups", "_node_pieces", start.alias("x"), start.alias("x_prev")).checkpoint()
    omega = 1.0
    for round_no in range(1, max_rounds + 1):
        shares = _spread(state.select("node", "_node_pieces", (F.col("x") / F.col("_total")).alias("_s")), "_node_pieces", "_node_salt")
        group_sums = by_node.join(shares, ["node", "_node_salt"]).groupBy("group").agg(F.sum("_s").alias("_S"))
        spread_sums = _spread(group_sums.join(group_pieces, "group"), "_group_pieces", "_group_salt")
        gathered = by_group.join(spread_sums, ["group", "_group_salt"]).groupBy("node").agg(F.sum("_S").alias("_in"))
        flow = (F.col("_in") - F.col("x") / F.col("_total") * F.col("_groups"))
        step = state.join(gathered, "node").withColumn("y", F.lit(teleport) + F.lit(damping) * flow)
        omega = _chebyshev_weight(round_no, damping, omega)
        nxt = step.select(
            "node",
            "_total",
            "_groups",
            "_node_pieces",
            "y",
            (F.lit(omega) * (F.col("y") - F.col("x_prev")) + F.col("x_prev")).alias("x_next"),
            "x",
            (F.abs(F.col("y") - F.col("x")) / F.col("x")).alias("_residual"),
        ).checkpoint()
        worst = nxt.agg(F.max("_residual")).first()[0]
        if worst is None or worst <= tolerance:
            return nxt.select("node", F.col("y").alias("rank_value"))
        state = nxt.select("node", "_total", "_groups", "_node_pieces", F.col("x_next").alias("x"), F.col("x").alias("x_prev"))
    raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")


def min_label_components(links: DataFrame) -> DataFrame:
    """Connected components of a bipartite graph ``(left, right)``, labelled by the smallest ``left``.

    Returns ``(node_side, node, component)`` for every node, with ``node_side``
    ``'left'`` or ``'right'``.  Each round gives every right node the smallest
    label of its left neighbours and every left node the smallest label of
    its right neighbours, then every left node takes its label's own label
    when that is smaller (pointer jumping: a label is always a left node of
    the same component and never grows, so the fixed point is the component
    minimum, but labels travel by doubling instead of one hop per round).
    Rounds stop when no left label changes.  The jump joins the left label
    table with itself on the label; the component's minimum is a hot label,
    which adaptive execution splits when the table is too large to broadcast.
    """
    # Spread by both ends, as distinct() leaves them: no task holds all links of a node.
    links = links.select("left", "right").distinct().checkpoint()
    labels = links.select(F.col("left").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        # Checkpointed, so that the next join reads plain shuffles: Spark splits their
        # skewed parts, but not those below an aggregate on the same key.
        right_labels = (
            links.join(labels.withColumnRenamed("node", "left"), "left").groupBy("right").agg(F.min("label").alias("label")).checkpoint()
        )
        pulled = (
            links.join(right_labels, "right").groupBy(F.col("left").alias("node")).agg(F.min("label").alias("_pulled"))
        )
        pulled_labels = labels.join(pulled, "node", "left").select(
            "node", F.least("label", F.coalesce("_pulled", "label")).alias("label"), (F.col("_pulled") < F.col("label")).alias("_changed")
        ).checkpoint()
        targets = pulled_labels.select(F.col("node").alias("_target"), F.col("label").alias("_jump"))
        new = (
            pulled_labels.join(targets, F.col("label") == F.col("_target"), "left")
            .select(
                "node",
                F.least("label", F.coalesce("_jump", "label")).alias("label"),
                (F.col("_changed") | F.coalesce(F.col("_jump") < F.col("label"), F.lit(False))).alias("_changed"),
            )
            .checkpoint()
        )
        changed = new.where(F.col("_changed")).limit(1).count()
        labels = new.select("node", "label")
        if changed == 0:
            break
    right_final = links.join(labels.withColumnRenamed("node", "left"), "left").groupBy(F.col("right").alias("node")).agg(
        F.min("label").alias("component")
    )
    return labels.select(F.lit("left").alias("node_side"), "node", F.col("label").alias("component")).unionByName(
        right_final.select(F.lit("right").alias("node_side"), "node", "component")
    )
