"""Stable assignment of documents to storage shards by a hierarchical weighted hash tree.

A document descends from regions to racks to shards. At each level every child
draws a hash of the document and the child's name, weighted by the child's
size, and the best draw wins. A child whose weight grows only gains documents
and one whose weight falls only loses them, so a change moves documents only
below the nodes whose weights changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Region name -> rack name -> shard number -> weight.
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """Equal regions of equal racks of equal shards, the shards numbered from 0."""
    return {
        f"region{r}": {f"rack{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)} for k in range(racks)}
        for r in range(regions)
    }


def with_new_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own.

    No existing node changes its weight, so documents move only into the new
    shard. In an existing region it would draw documents to its neighbours too.
    """
    return tree | {f"region-of-{shard}": {"rack0": {shard: weight}}}


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _draw(key: Column, path: str, children: dict) -> Column:
    """The name of the child with the best weighted draw (an exponential variable with the child's weight as its rate)."""
    if len(children) == 1:
        return F.lit(str(next(iter(children))))
    draws = []
    for name, node in children.items():
        uniform = (F.pmod(F.xxhash64(key, F.lit(f"{path}/{name}")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        draws.append(F.struct((F.log(uniform) / _weight(node)).alias("draw"), F.lit(str(name)).alias("child")))
    return F.array_max(F.array(*draws))["child"]


def with_shard(rows: DataFrame, tree: Tree, name: str, key: str = "doc_id") -> DataFrame:
    """Add the shard of each row as an int column ``name``.

    Only ``key`` and the tree decide. Rows with a null key all go to one
    shard; repeated keys stay together. Empty shards are possible.
    """

    def choose(column: str, options: dict[str, Column]) -> Column:
        return reduce(lambda rest, o: rest.when(F.col(column) == o[0], o[1]), options.items(), F.when(F.lit(False), F.lit("")))

    racks = {r: _draw(F.col(key), r, node) for r, node in tree.items()}
    shards = {f"{r}/{k}": _draw(F.col(key), f"{r}/{k}", node) for r, racks_ in tree.items() for k, node in racks_.items()}
    return (
        rows.withColumn("_region", _draw(F.col(key), "", tree))
        .withColumn("_rack", F.concat_ws("/", "_region", choose("_region", racks)))
        .withColumn(name, choose("_rack", shards).cast("int"))
        .drop("_region", "_rack")
    )
