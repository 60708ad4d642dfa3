"""Mix sources to target weights, by budgets handed down a tree.

The corpus is a tree, for instance domain, language, source. A token budget
is split among the children of each node by weight. A child that can't fill
its part (its tokens, repeated for the epochs allowed, run out) leaves the
rest to its siblings first; only what a whole branch can't take goes further
up. Each leaf then reads its documents in a seeded random order per epoch and
stops when its budget is reached.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.workspace import Workspace
from tillroll.session import read_table

#: A leaf's random order is cut into this many parts, so no task orders a whole leaf.
ORDER_PARTS = 1024

#: Leaves have their totals on the driver and their plan on every executor; more than this is an error.
MOST_LEAVES = 100_000


@dataclass(frozen=True)
class Mix:
    """Target weights and how far to go to meet them.

    ``weights`` maps a path from the root, such as ("web", "en"), to its weight
    among its siblings; others weigh 1. ``budget_share`` is the budget as a
    share of all tokens there are. A document is used at most ``epochs`` times.
    """

    weights: dict[tuple[str, ...], float] = field(default_factory=dict)
    budget_share: float = 1.0
    epochs: int = 2
    seed: int = 1


def split_budget(tokens: dict[tuple[str, ...], int], mix: Mix) -> dict[tuple[str, ...], float]:
    """Tokens to take from each leaf, given the tokens that each holds."""
    children: dict[tuple[str, ...], set[tuple[str, ...]]] = defaultdict(set)
    room: dict[tuple[str, ...], float] = defaultdict(float)
    for leaf, size in tokens.items():
        for depth in range(len(leaf) + 1):
            room[leaf[:depth]] += size * mix.epochs
            if depth:
                children[leaf[: depth - 1]].add(leaf[:depth])
    given = {(): min(room[()], sum(tokens.values()) * mix.budget_share)}
    queue = [()]
    while queue:
        node = queue.pop()
        open_children, left = sorted(children[node]), given[node]
        while open_children:
            unit = left / (sum(mix.weights.get(c, 1.0) for c in open_children) or 1.0)
            full = [c for c in open_children if room[c] <= mix.weights.get(c, 1.0) * unit]
            for c in full or open_children:
                given[c] = room[c] if full else mix.weights.get(c, 1.0) * unit
            left -= sum(given[c] for c in full)
            open_children = [c for c in open_children if c not in set(full)] if full else []
        queue.extend(children[node])
    return {leaf: given[leaf] for leaf in tokens}


def word_count(text: str | Column) -> Column:
    """Words of a text, the default measure of its tokens; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame, levels: dict[str, Column], mix: Mix, id_column: str = "doc_id", text_column: str = "text", tokens: Column | None = None
) -> DataFrame:
    """The documents of the mix, one row per use, with all columns and the epoch (from 0) of the use.

    ``levels`` names the tree's levels from the top, with the expression that
    gives a document's place on each; NULL counts as the empty name. A leaf ends
    with the document that reaches its budget, so it exceeds it by less than one
    document. Documents without tokens cost nothing and are used with the rest of
    their leaf. Which documents are used depends on their id and text and the
    seed, not on partitioning; repeated rows go in or out together. A column
    named ``epoch`` is replaced. An empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "mixing")
    leaf = F.array(*(F.coalesce(c.cast("string"), F.lit("")) for c in levels.values()))
    size = word_count(text_column) if tokens is None else tokens.cast("long")
    key = F.xxhash64(id_column, text_column)
    sizes = work.save(docs.select(leaf.alias("leaf"), key.alias("key"), size.alias("tokens")), "sizes")

    totals = sizes.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).limit(MOST_LEAVES + 1).collect()
    if len(totals) > MOST_LEAVES:
        raise ValueError(f"more than {MOST_LEAVES} leaves; use fewer or coarser levels")
    held = {tuple(row["leaf"]): row["tokens"] for row in totals}
    plan = []
    for path, wanted in split_budget(held, mix).items():
        whole = min(int(wanted // held[path]), mix.epochs) if held[path] else int(mix.budget_share > 0)
        plan.append((list(path), whole, float(wanted - whole * held[path])))
    plans = docs.sparkSession.createDataFrame(plan, "leaf array<string>, whole int, rest double")

    placed = sizes.join(F.broadcast(plans), "leaf").where("rest > 0").withColumn("place", _place(F.col("key"), mix.seed))
    part = F.shiftrightunsigned("place", 64 - ORDER_PARTS.bit_length() + 1)
    placed = placed.withColumn("part", part)
    parts = placed.groupBy("leaf", "part").agg(F.sum("tokens").alias("in_part"))
    upto = Window.partitionBy("leaf").orderBy("part")
    parts = parts.withColumn("before", F.sum("in_part").over(upto) - F.col("in_part"))
    last = placed.join(parts, ["leaf", "part"]).where("before < rest and before + in_part >= rest")
    inside = Window.partitionBy("leaf", "part").orderBy("order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = last.withColumn("order", _unsigned("place"))
    reached = last.withColumn("upto", F.col("before") + F.sum("tokens").over(inside)).where("upto >= rest")
    ends = reached.groupBy("leaf").agg(F.min("order").alias("end"))
    plans = work.save(plans.join(ends, "leaf", "left"), "plans")

    names = [c for c in docs.columns if c != "epoch"]
    given = docs.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate(names)), leaf.alias("leaf"), key.alias("key"))
    used = given.join(F.broadcast(plans), "leaf")
    more = (F.col("rest") > 0) & (_unsigned(_place(F.col("key"), mix.seed)) <= F.col("end"))
    uses = F.col("whole") + F.coalesce(more, F.lit(False)).cast("int")
    epochs = F.when(uses > 0, F.sequence(F.lit(0), uses - 1))
    return used.select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(names)), F.explode(epochs).alias("epoch"))


def _place(key: Column, seed: int) -> Column:
    """A document's place in the random order of its leaf's last epoch."""
    return F.xxhash64(F.lit(seed), F.col("whole"), key)


def _unsigned(place: str | Column) -> Column:
    """The place as a number that orders like its bits, highest bit included."""
    place = F.col(place) if isinstance(place, str) else place
    return place.bitwiseXOR(F.lit(-(1 << 63)))


def documents_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Mix documents by domain (the source's name without its number), language and source."""
    domain = F.regexp_extract("source", r"^(.*?)[0-9]*$", 1)
    return mix_sources(docs, {"domain": domain, "language": F.col("lang"), "source": F.col("source")}, mix)


def language_weights(docs: DataFrame, weights: dict[str, float]) -> Mix:
    """Weights for languages that hold in every domain of ``docs``."""
    domains = docs.select(F.coalesce(F.regexp_extract("source", r"^(.*?)[0-9]*$", 1), F.lit("")).alias("domain")).distinct()
    rows = domains.limit(MOST_LEAVES).collect()
    return Mix(weights={(row.domain, language): weight for row in rows for language, weight in weights.items()})


def query_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix as large as the corpus with two fifths English and one fifth each of German, French and Spanish."""
    docs = read_table(spark, tables_dir, "documents")
    return documents_mix(docs, language_weights(docs, {"en": 2, "de": 1, "fr": 1, "es": 1})).select("doc_id", "lang", "source", "epoch")
