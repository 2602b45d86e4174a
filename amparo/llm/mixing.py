"""Weighted source mixing using hierarchical token budget allocation.

Documents are grouped into the leaves of a tree such as domain, language, source. The token budget
is allocated top-down: each node splits its budget among its children by weight, and any excess over
a child's capacity is redistributed to its siblings. Only the siblings' combined shortfall goes to
other branches. Each leaf then samples its documents in seeded epochs until its budget is exhausted.
The tree is never collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from amparo.llm.frames import (
    join_doc_results,
    doc_key,
    uniform_slices,
    salted_group_join,
    materialize,
    sanitized_text,
)
from amparo.operators.running import Measure, Slices, with_running_aggregates

# Siblings with equal capacity and weight are grouped, so a parent's task sees one row per group.
# For any number of children sharing n tokens, there are fewer than sqrt(2n) groups per weight.
_NODE_GROUP_KEYS = ("parent", "capacity", "weight")

# Ranking uses at most about one slice per this many leaves, to keep query plans small.
LEAVES_PER_SLICE = 1000


@dataclass(frozen=True)
class MixtureLevel:
    """A level of the tree: a column and the weights of its values relative to their siblings.

    Nulls and unlisted values each get the ``default`` weight. A weight of 0 excludes a branch.
    """

    column: str | Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def value(self) -> Column:
        return (col(self.column) if isinstance(self.column, str) else self.column).cast(
            "string"
        )

    def weight_of(self, value: Column) -> Column:
        entries = [
            lit(x)
            for name, weight in self.weights.items()
            for x in (name, float(weight))
        ]
        explicit_weight = try_element_at(
            create_map(*entries).cast("map<string, double>"), value
        )
        return coalesce(explicit_weight, lit(float(self.default)))


def word_count() -> Column:
    """Count the words in ``text``, as a length measure that needs no tokenizer."""
    return regexp_count(sanitized_text(), lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None = None,
    *,
    tokens: Column | None = None,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Sample ``budget`` tokens (default: the total in ``docs``) using the weights in ``levels``.

    Returns one row per document and ``epoch`` it is sampled in, with its ``n_tokens`` and the
    ``n_selected`` tokens that fit within the budget. These differ only for a leaf's last document,
    whose text is not truncated. ``tokens`` gives a document's length and defaults to word count.
    No document is sampled more than ``max_epochs`` times, even if that leaves the budget unmet.

    Documents with a zero or null token count are never selected. Rows are deduplicated on id, text
    and leaf. A null id is treated like any other id, and nulls in a level's column form their own
    branch.
    """
    if not levels or max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "mixing needs a level, an epoch and a budget that is not negative"
        )
    path = array(*(level.value() for level in levels))
    key = doc_key(to_json(path))
    length = (word_count() if tokens is None else tokens).cast("long")
    doc_lengths = materialize(
        docs.groupBy(key.alias("doc"), path.alias("path"))
        .agg(F.max(length).alias("n_tokens"))
        .filter("n_tokens > 0")
    )
    total_tokens = F.sum("n_tokens").alias("supply")
    leaves = materialize(
        doc_lengths.groupBy("path").agg(total_tokens, count("*").alias("size"))
    )
    if budget is None:
        budget = leaves.agg(F.sum("supply")).first()[0] or 0
    budgets = materialize(
        leaves.join(allocate_leaf_budgets(leaves, levels, budget, max_epochs), "path")
    )

    assignments = _assign_epochs(
        salted_group_join(doc_lengths, budgets, ["path"], col("doc")), seed
    )
    sampled, assignment_col = join_doc_results(
        docs, assignments, "inner", key=key, once=True
    )
    fields = {
        name: col(assignment_col)[name] for name in ("epoch", "n_tokens", "n_selected")
    }
    return sampled.withColumns(fields).drop(assignment_col)


def allocate_leaf_budgets(
    leaves: DataFrame, levels: Sequence[MixtureLevel], budget: int, max_epochs: int
) -> DataFrame:
    """Allocate an integer ``budget`` to each positive-weight leaf ``path`` given its ``supply``."""
    for depth, level in enumerate(levels):
        leaves = leaves.filter(level.weight_of(col("path")[depth]) > 0)
    parents = None
    slices = uniform_slices(leaves, at_most=1 + leaves.count() // LEAVES_PER_SLICE)
    for depth, level in enumerate(levels):
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg((F.sum("supply") * max_epochs).alias("capacity"))
            .withColumn("parent", F.slice("path", 1, depth))
            .withColumn("weight", level.weight_of(col("path")[depth]))
        )
        groups = nodes.groupBy(*_NODE_GROUP_KEYS).agg(count("*").alias("size"))
        if parents is None:
            groups = groups.withColumn("shared", lit(budget))
        else:
            groups = groups.join(
                parents.toDF("parent", "shared").hint("merge"), "parent"
            )
        parents = _split_budget_evenly(
            nodes, materialize(_allocate_group_budgets(groups)), slices
        )
    return parents


def _allocate_group_budgets(groups: DataFrame) -> DataFrame:
    """Split each parent's ``shared`` budget among its child groups by weight, capped at capacity.

    This is water-filling: children saturate in order of capacity / weight. For each prefix assumed
    saturated, the remaining budget gives a rate per unit weight; the true rate is the maximum.
    """
    capacity, weight = (col(name) * col("size") for name in ("capacity", "weight"))
    window = Window.partitionBy("parent")
    sort_keys = (expr("capacity / weight"), *_NODE_GROUP_KEYS)
    asc_window = window.orderBy(*sort_keys)
    desc_window = window.orderBy(*map(desc, sort_keys))
    remaining_budget = col("shared") - F.sum(capacity).over(asc_window) + capacity
    rounded_share = col("reached") - lag("reached", default=0).over(asc_window)
    return (
        groups.withColumn("rate", remaining_budget / F.sum(weight).over(desc_window))
        .withColumn("share", least(capacity, F.max("rate").over(window) * weight))
        .withColumn("reached", F.round(F.sum("share").over(asc_window)).cast("long"))
        .select(
            *_NODE_GROUP_KEYS, "size", least(capacity, rounded_share).alias("budget")
        )
    )


def _split_budget_evenly(
    nodes: DataFrame, groups: DataFrame, slices: Slices
) -> DataFrame:
    """Split each group's budget evenly among its nodes, assigning the remainder in hash order."""
    hashed_nodes = nodes.withColumn("draw", xxhash64("path"))
    measures = {
        name: Measure(F.max, col(name), whole_group=True) for name in ("size", "budget")
    }
    measures["place"] = Measure(F.sum, isnotnull("draw").cast("int"))
    combined = hashed_nodes.unionByName(groups, allowMissingColumns=True)
    return (
        with_running_aggregates(
            combined, measures, ["draw", "path"], _NODE_GROUP_KEYS, slices=slices
        )
        .filter("draw IS NOT NULL")
        .selectExpr("path", "budget DIV size + int(place <= budget % size) AS budget")
    )


def _assign_epochs(doc_lengths: DataFrame, seed: int) -> DataFrame:
    """Return a row per sampled ``doc`` and epoch. Only the last, partial epoch needs ordering."""
    hashed_docs = doc_lengths.selectExpr(
        "doc",
        "path",
        "n_tokens",
        "int(budget DIV supply) AS last_epoch",
        "budget % supply AS last_budget",
        f"xxhash64({seed}L, last_epoch, doc) AS draw",
    )
    measures = {"read": Measure(F.sum, col("n_tokens"))}
    remaining_budget = col("last_budget") - col("read") + col("n_tokens")
    n_selected = least(
        "n_tokens", when(col("epoch") == col("last_epoch"), remaining_budget)
    )
    return (
        with_running_aggregates(
            hashed_docs,
            measures,
            ["draw", "doc"],
            ["path"],
            slices=uniform_slices(hashed_docs),
        )
        .withColumn("epoch", explode(sequence(lit(0), "last_epoch")))
        .withColumn("n_selected", n_selected)
        .filter("n_selected > 0")
        .select("doc", struct("epoch", "n_tokens", "n_selected"))
    )
