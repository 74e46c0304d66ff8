"""Graph traversal using iterative joins. The iteration count is logarithmic in the graph size.

Each iteration is written to shared storage, so executor loss costs at most one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkroster.operators.grouping import union_all
from sparkroster.operators.joins import StoredLookup
from sparkroster.sources.storage import materialize, materialize_with_metrics, release

# An iteration multiplies the distance covered by (hops + 1). Broadcast joins need no shuffle, so
# an iteration using them takes this many hops. Otherwise it takes one, salted to handle hubs.
BROADCAST_HOPS = 7


def bidirectional_edges(left_col: str, right_col: str) -> Column:
    """Return an array of (`source`, `target`) edges in both directions between two node columns."""
    return F.array(
        *(
            F.struct(F.col(source).alias("source"), F.col(target).alias("target"))
            for source, target in ((left_col, right_col), (right_col, left_col))
        )
    )


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Follow (`node`, `parent`) pointers, one per node, up to a node that has no parent.

    Adds that `root` and the node's `depth`. Both are null if the path leads into a cycle.

    Uses pointer jumping: each iteration extends every unresolved path by the path that starts at
    its endpoint. The shortest resolvable path always completes, so once an iteration resolves
    none, only paths into cycles remain.
    """
    is_pending = ~F.col("is_done")
    initial_df = paths_df = materialize(
        parents.select(
            "node",
            "parent",
            F.col("parent").alias("root"),
            F.lit(1).cast("bigint").alias("depth"),
            F.lit(False).alias("is_done"),
        ),
        "walks",
    )
    resolved_dfs = []
    while True:
        known_df = extended_df = paths_df.filter(is_pending)
        if resolved_dfs:
            endpoints_df = known_df.select(F.col("root").alias("node")).distinct()
            known_df = known_df.unionByName(
                union_all(resolved_dfs).join(endpoints_df, "node", "left_semi")
            )
        lookup = StoredLookup.of(
            known_df.select("node", F.struct("root", "depth", "is_done")).toDF(
                "root", "onward"
            )
        )
        for _ in range(BROADCAST_HOPS if lookup.is_small else 1):
            extended_df = _hop(extended_df, lookup)
        paths_df, metrics = materialize_with_metrics(
            extended_df,
            "walks",
            done=F.count_if("is_done"),
            open=F.count_if(is_pending),
        )
        release(lookup.rows)
        resolved_dfs.append(paths_df.filter("is_done"))
        if not metrics["done"] or not metrics["open"]:
            release(initial_df)
            cyclic_df = paths_df.filter(is_pending).select("node", "parent")
            return union_all([*resolved_dfs, cyclic_df]).drop("is_done")


def _hop(walks: DataFrame, onward: StoredLookup) -> DataFrame:
    """Extend each path by the known path from its endpoint, or mark it done if there is none."""
    return onward.join(walks, ["root"], "left").select(
        "node",
        "parent",
        F.coalesce("onward.root", "root").alias("root"),
        (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
        F.coalesce("onward.is_done", F.lit(True)).alias("is_done"),
    )
